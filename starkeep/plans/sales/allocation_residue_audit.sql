SELECT sales_order_id, count(*) AS line_count,
       tax_amt - sum(allocated_tax_amt) AS tax_residue,
       freight - sum(allocated_freight) AS freight_residue,
       subtotal - round(sum(line_total), 4) AS subtotal_gap,
       if(subtotal_gap = 0, 'rounding', 'subtotal') AS cause
FROM $shipped_lines JOIN $line_shares USING (sales_order_detail_id)
GROUP BY sales_order_id, tax_amt, freight, subtotal
HAVING tax_residue <> 0 OR freight_residue <> 0
