"""A small hand-made marketplace, written as CSV extracts.

All rows are made up for the tests: ids, cities and amounts are invented
to exercise trimming, case changes, blank keys, bad casts, ties and
ineligible orders.  The expected figures were worked out by hand.
"""

from __future__ import annotations

import os

CUSTOMERS = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,uA,01001," Sao Paulo ",sp
c2,uA,20010," RIO DE JANEIRO",rj
c3,uB,30110,Belo Horizonte,MG
c4,uC,01002,sao paulo,SP
c5,uD,40010,salvador,BA
c6,uE,80010,curitiba,PR
c7,uF,90010,porto alegre,RS
c8,uG,50010,recife,PE
c8,uG,50010,recife,PE
c9,uH,60010,fortaleza,CE
"  ",uX,00000,nowhere,ZZ
"""

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-10 10:00:00,,,,
o2,c2,DELIVERED,2018-06-30 00:01:00,,,,
o3,c3,shipped,2018-06-29 23:59:00,,,,
o4,c4,delivered,2018-06-01 12:00:00,,,,
o5,c5,delivered,2018-03-01 09:00:00,,,,
o6,c6,invoiced,2018-02-01 09:00:00,,,,
o7,c7,canceled,2018-09-01 09:00:00,,,,
o8,c8,delivered,2018-06-15 08:00:00,,,,
o9,c8,,2018-08-01 08:00:00,,,,
o10,c9,delivered,2018-03-01 18:00:00,,,,
"""

ITEMS = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,,,,60.00,6.00
o1,2,,,,40.00,4.00
o2,1,,,,50.00,5.00
o3,1,,,,300.00,30.00
o4,1,,,,200.00,20.00
o6,1,,,,0.00,7.50
o8,1,,,,40.00,4.00
o8,x,,,,10.00,1.00
o10,1,,,,50.00,10.00
"""

PAYMENTS = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,80.00
o1,2,voucher,1,30.00
o2,1,boleto,1,55.00
o3,1,credit_card,10,330.00
o4,1,debit_card,1,220.00
o5,1,not_defined,1,0.00
o7,1,credit_card,1,999.00
o8,1,Credit_Card,2,44.00
o10,1,boleto,abc,60.00
"""

REVIEWS = '''review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,5,,"bom
""ok""",,
r1,o2,2,,"   ",,
r2,o3,4,,não,,
r3,o4,6,,x,,
r4,o5,1,,,,
r5,o7,1,,ruim,,
'''

FILES = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
}


def write_extracts(folder: str, overrides: dict[str, str] | None = None) -> str:
    """Write the five CSV extracts under ``folder``; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    for table, text in {**FILES, **(overrides or {})}.items():
        with open(os.path.join(folder, f"{table}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


# Expected RFM rows: person -> (city, state, zip, recency, frequency, monetary, r, f, m, segment)
EXPECTED_RFM = {
    "uA": ("rio de janeiro", "RJ", "20010", 0, 2, 165.0, 4, 2, 3, "loyal"),
    "uB": ("belo horizonte", "MG", "30110", 1, 1, 330.0, 3, 1, 4, "new_high_value"),
    "uC": ("sao paulo", "SP", "01002", 29, 1, 220.0, 2, 1, 3, "at_risk_high_value"),
    "uD": ("salvador", "BA", "40010", 121, 1, 0.0, 1, 1, 1, "lapsed"),
    "uE": ("curitiba", "PR", "80010", 149, 1, 0.0, 1, 1, 1, "lapsed"),
    "uG": ("recife", "PE", "50010", 15, 1, 44.0, 3, 1, 2, "recent"),
    "uH": ("fortaleza", "CE", "60010", 121, 1, 60.0, 2, 1, 2, "lapsed"),
}

# person -> (review_count, avg score, low ratio, comment ratio, avg comment length)
EXPECTED_REVIEWS = {
    "uA": (2, 3.5, 0.5, 0.5, 8.0),
    "uB": (1, 4.0, 0.0, 1.0, 3.0),
    "uD": (1, 1.0, 1.0, 0.0, None),
}

# person -> (basket size, item price, freight, freight ratio, avg inst, max inst, credit, boleto, voucher, debit)
EXPECTED_BASKET_PAYMENT = {
    "uA": (1.5, 50.0, 15.0, 0.1, 1.67, 3, 0.4848, 0.3333, 0.1818, 0.0),
    "uB": (1.0, 300.0, 30.0, 0.1, 10.0, 10, 1.0, 0.0, 0.0, 0.0),
    "uC": (1.0, 200.0, 20.0, 0.1, 1.0, 1, 0.0, 0.0, 0.0, 1.0),
    "uD": (None, None, None, None, 1.0, 1, None, None, None, None),
    "uE": (1.0, 0.0, 7.5, None, None, None, None, None, None, None),
    "uG": (1.0, 40.0, 4.0, 0.1, 2.0, 2, 0.0, 0.0, 0.0, 0.0),
    "uH": (1.0, 50.0, 10.0, 0.2, None, None, 0.0, 1.0, 0.0, 0.0),
}
