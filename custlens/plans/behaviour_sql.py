"""DuckDB reference SQL for the reports on behaviour over time (see sql_parts)."""

from custlens.plans.sql_parts import money, ratio, with_marts

_PERSON_ORDERS = """SELECT customer_unique_id, CAST(order_purchase_timestamp AS DATE) AS day, coalesce(value_cents, 0) AS cents
  FROM stg_orders LEFT JOIN order_value_cents USING (order_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"""

CHURN_LABELS_SQL = with_marts(
    f"""SELECT d.build_date, p.customer_unique_id, CAST(count(o.day) AS BIGINT) AS orders_ahead,
  {money('coalesce(sum(o.cents), 0)')} AS revenue_ahead, count(o.day) = 0 AS churned
FROM (SELECT DISTINCT last_day(CAST(order_purchase_timestamp AS DATE)) AS build_date FROM stg_orders
      WHERE order_purchase_timestamp IS NOT NULL) d
JOIN (SELECT customer_unique_id, min(day) AS first_day FROM ({_PERSON_ORDERS}) GROUP BY 1) p ON p.first_day <= d.build_date
LEFT JOIN ({_PERSON_ORDERS}) o
  ON o.customer_unique_id = p.customer_unique_id AND o.day > d.build_date AND o.day <= d.build_date + 90
WHERE d.build_date + 90 <= (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM stg_orders)
GROUP BY 1, 2"""
)

COHORT_RETENTION_SQL = with_marts(
    f"""SELECT cohort_month, month_number, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons,
  {ratio('count(DISTINCT customer_unique_id)', 'any_value(everyone)', 4)} AS retention, {money('sum(cents)')} AS revenue
FROM (SELECT *, CAST(date_diff('month', cohort_month, day) AS BIGINT) AS month_number
      FROM ({_PERSON_ORDERS})
      JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS everyone
            FROM (SELECT customer_unique_id, CAST(date_trunc('month', min(day)) AS DATE) AS cohort_month
                  FROM ({_PERSON_ORDERS}) GROUP BY 1)) USING (customer_unique_id))
GROUP BY 1, 2"""
)

DELIVERY_LATENESS_QUANTILES_SQL = with_marts(
    """SELECT customer_state, CAST(count(*) AS BIGINT) AS orders,
  CAST(quantile_disc(late, 0.5) AS BIGINT) AS median_days_late, CAST(quantile_disc(late, 0.9) AS BIGINT) AS p90_days_late
FROM (SELECT s.customer_state,
        date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS late
      FROM stg_orders s JOIN clean_orders o USING (order_id))
WHERE late IS NOT NULL GROUP BY 1"""
)

COMPLAINT_WORDS_SQL = with_marts(
    f"""SELECT word, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (WHERE review_score <= 2) AS BIGINT) AS low_reviews,
  {ratio('count(*) FILTER (WHERE review_score <= 2)', 'count(*)', 4)} AS low_share
FROM (SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\\p{{L}}\\p{{M}}]+'))) AS word
      FROM clean_order_reviews)
GROUP BY word"""
)

REVIEW_RESPONSE_TIMES_SQL = with_marts(
    f"""SELECT review_score, month, CAST(count(*) AS BIGINT) AS reviews, CAST(count(days) AS BIGINT) AS answered,
  {ratio('sum(days)', 'count(days)', 2)} AS avg_days, {ratio('count(*) FILTER (WHERE days <= 7)', 'count(*)', 4)} AS within_week_share
FROM (SELECT review_score, CAST(date_trunc('month', review_creation_date) AS DATE) AS month,
        date_diff('day', CAST(review_creation_date AS DATE), CAST(review_answer_timestamp AS DATE)) AS days
      FROM clean_order_reviews WHERE review_creation_date IS NOT NULL)
GROUP BY 1, 2"""
)
