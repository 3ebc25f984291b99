-- Each shipped line's share of tax and freight, worked out in whole ten-thousandths.
WITH scaled AS (
    SELECT sales_order_detail_id, (subtotal::DECIMAL(38, 4) * 1000000)::HUGEINT AS whole,
           (line_total * 1000000)::HUGEINT * (tax_amt * 10000)::HUGEINT AS tax,
           (line_total * 1000000)::HUGEINT * (freight * 10000)::HUGEINT AS carriage
    FROM $shipped_lines WHERE subtotal <> 0
)
SELECT sales_order_detail_id,
       ((sign(tax) * sign(whole) * ((2 * abs(tax) + abs(whole)) // (2 * abs(whole))))
           ::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4) AS allocated_tax_amt,
       ((sign(carriage) * sign(whole) * ((2 * abs(carriage) + abs(whole)) // (2 * abs(whole))))
           ::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4) AS allocated_freight
FROM scaled
