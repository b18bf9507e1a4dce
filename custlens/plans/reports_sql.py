"""DuckDB reference SQL for the reports (see sql_parts)."""

from custlens.plans.sql_parts import cents, money, ratio, with_marts

KPI_SUMMARY_SQL = with_marts(
    f"""SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS customers,
  {money('sum(' + cents('monetary') + ')')} AS total_revenue,
  {ratio('sum(' + cents('avg_review_score') + ')', 'count(avg_review_score) * 100', 2)} AS avg_review_score
FROM customer_360"""
)

REVENUE_BY_STATE_SQL = with_marts(
    f"""SELECT customer_state, CAST(count(*) AS BIGINT) AS customers,
  {money('sum(' + cents('monetary') + ')')} AS revenue
FROM customer_360 GROUP BY customer_state
ORDER BY revenue DESC, customer_state ASC NULLS LAST"""
)

SEGMENT_SUMMARY_SQL = with_marts(
    f"""SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers,
  {money('sum(' + cents('monetary') + ')')} AS revenue,
  {ratio('sum(recency_days)', 'count(recency_days)', 2)} AS avg_recency_days,
  {ratio('sum(frequency)', 'count(frequency)', 2)} AS avg_frequency,
  {ratio('sum(' + cents('avg_review_score') + ')', 'count(avg_review_score) * 100', 2)} AS avg_review_score
FROM customer_360 GROUP BY rfm_segment"""
)

STATE_SEGMENT_COUNTS_SQL = with_marts(
    """SELECT customer_state, rfm_segment, CAST(count(*) AS BIGINT) AS customers
FROM customer_360 GROUP BY customer_state, rfm_segment"""
)

TOP_CUSTOMERS_BY_MONETARY_SQL = with_marts(
    """SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS BIGINT) AS rank,
  customer_unique_id, monetary, frequency, rfm_segment, customer_state
FROM customer_360 WHERE customer_unique_id IS NOT NULL
ORDER BY monetary DESC, customer_unique_id LIMIT 100"""
)

REVIEW_SCORE_BY_STATE_SQL = with_marts(
    f"""SELECT customer_state, CAST(count(avg_review_score) AS BIGINT) AS reviewers,
  {ratio('sum(' + cents('avg_review_score') + ')', 'count(avg_review_score) * 100', 2)} AS avg_review_score
FROM customer_360 GROUP BY customer_state"""
)

PERSON_IDENTITY_MAP_SQL = with_marts(
    """SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS customer_ids,
  CAST(count(DISTINCT customer_state) AS BIGINT) AS states,
  CAST(count(DISTINCT customer_city) AS BIGINT) AS cities,
  CAST(count(DISTINCT customer_zip_code_prefix) AS BIGINT) AS zips
FROM clean_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""
)

REVENUE_RECONCILIATION_SQL = with_marts(
    f"""SELECT {money('p')} AS payments_total, {money('m')} AS monetary_total,
  {money('coalesce(m, 0) - coalesce(p, 0)')} AS difference
FROM (SELECT sum({cents('payment_value')}) AS p FROM clean_order_payments
      WHERE order_id IN (SELECT order_id FROM stg_orders)) a,
     (SELECT sum({cents('monetary')}) AS m FROM customer_rfm) b"""
)

PAYMENT_TYPE_SUMMARY_SQL = with_marts(
    f"""SELECT p.payment_type, CAST(count(*) AS BIGINT) AS payment_rows,
  CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
  {money('sum(' + cents('p.payment_value') + ')')} AS total_value,
  {ratio('sum(p.payment_installments)', 'count(p.payment_installments)', 2)} AS avg_installments
FROM clean_order_payments p JOIN stg_orders s ON p.order_id = s.order_id
GROUP BY p.payment_type"""
)

REVIEW_SCORE_DISTRIBUTION_SQL = with_marts(
    f"""SELECT review_score, reviews, with_comment,
  {ratio('reviews', 'sum(reviews) OVER ()', 4)} AS share
FROM (SELECT r.review_score, CAST(count(*) AS BIGINT) AS reviews,
        CAST(count(r.review_comment_message) AS BIGINT) AS with_comment
      FROM clean_order_reviews r JOIN stg_orders s ON r.order_id = s.order_id
      GROUP BY r.review_score)"""
)

MONTHLY_REVENUE_SQL = with_marts(
    f"""SELECT m.month, m.orders, m.revenue, m.persons,
  CAST(coalesce(f.new_persons, 0) AS BIGINT) AS new_persons
FROM (SELECT CAST(date_trunc('month', s.order_purchase_timestamp) AS DATE) AS month,
        CAST(count(*) AS BIGINT) AS orders,
        {money('sum(coalesce(v.value_cents, 0))')} AS revenue,
        CAST(count(DISTINCT s.customer_unique_id) AS BIGINT) AS persons
      FROM stg_orders s LEFT JOIN order_value_cents v ON s.order_id = v.order_id
      WHERE s.order_purchase_timestamp IS NOT NULL GROUP BY 1) m
LEFT JOIN (SELECT CAST(date_trunc('month', first_order_ts) AS DATE) AS month, count(*) AS new_persons
           FROM customer_rfm WHERE customer_unique_id IS NOT NULL AND first_order_ts IS NOT NULL
           GROUP BY 1) f ON m.month = f.month"""
)

UNPAID_ELIGIBLE_ORDERS_SQL = with_marts(
    """SELECT order_id, customer_unique_id, order_status FROM stg_orders
WHERE order_id NOT IN (SELECT order_id FROM clean_order_payments)"""
)

ORDERS_WITHOUT_ITEMS_SQL = with_marts(
    """SELECT order_id, customer_unique_id, order_status FROM stg_orders
WHERE order_id NOT IN (SELECT order_id FROM clean_order_items)"""
)

UNMATCHED_REVIEWS_SQL = with_marts(
    """SELECT review_id, order_id,
  CASE WHEN order_id IN (SELECT order_id FROM clean_orders) THEN 'not_eligible' ELSE 'no_order' END AS reason
FROM clean_order_reviews WHERE order_id NOT IN (SELECT order_id FROM stg_orders)"""
)

MULTI_ORDER_REVIEWS_SQL = with_marts(
    """SELECT r.review_id, CAST(count(DISTINCT r.order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT s.customer_unique_id) AS BIGINT) AS persons
FROM clean_order_reviews r LEFT JOIN stg_orders s ON r.order_id = s.order_id
GROUP BY r.review_id HAVING count(DISTINCT r.order_id) >= 2"""
)

DELIVERY_PERFORMANCE_SQL = with_marts(
    f"""SELECT month, customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE late > 0) AS BIGINT) AS late_orders,
  {ratio('count(*) FILTER (WHERE late > 0)', 'count(*)', 4)} AS late_share,
  {ratio('sum(late) FILTER (WHERE late > 0)', 'count(*) FILTER (WHERE late > 0)', 2)} AS avg_days_late
FROM (SELECT CAST(date_trunc('month', s.order_purchase_timestamp) AS DATE) AS month, s.customer_state,
        date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS late
      FROM stg_orders s JOIN clean_orders o ON s.order_id = o.order_id
      WHERE s.order_status = 'delivered' AND s.order_purchase_timestamp IS NOT NULL
        AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
GROUP BY month, customer_state"""
)

SELLER_CONCENTRATION_SQL = with_marts(
    f"""SELECT CAST(row_number() OVER (ORDER BY revenue_cents DESC NULLS LAST, seller_id ASC NULLS LAST) AS BIGINT) AS rank,
  seller_id, items, {money('revenue_cents')} AS revenue,
  {ratio('revenue_cents', 'total_cents', 4)} AS revenue_share,
  {ratio('sum(revenue_cents) OVER (ORDER BY revenue_cents DESC NULLS LAST, seller_id ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'total_cents', 4)} AS cumulative_share
FROM (SELECT i.seller_id, CAST(count(*) AS BIGINT) AS items, sum({cents('i.price')}) AS revenue_cents
      FROM clean_order_items i WHERE i.order_id IN (SELECT order_id FROM stg_orders) GROUP BY i.seller_id) s,
     (SELECT sum({cents('price')}) AS total_cents FROM clean_order_items WHERE order_id IN (SELECT order_id FROM stg_orders)) t
ORDER BY revenue_cents DESC NULLS LAST, seller_id ASC NULLS LAST LIMIT 20"""
)
