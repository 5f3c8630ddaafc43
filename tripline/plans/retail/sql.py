"""The results of the retail jobs in DuckDB SQL, for the tests to compare with."""

from tripline.plans.sql_parts import number, time, whole

RETAIL_CLEAN_AND_REJECT = f"""
SELECT CASE (quantity > 0 AND unitprice > 0 AND invoiceno NOT LIKE 'C%')
           WHEN true THEN 'clean' WHEN false THEN 'rejected' ELSE 'undecided' END AS status, *
FROM (
    SELECT invoiceno, stockcode, description, {whole("sale.quantity")} AS quantity,
           {number("sale.unitprice")} AS unitprice, {time("sale.invoicedate")} AS invoicedate,
           customerid, country, sale.quantity AS raw_quantity, sale.unitprice AS raw_unitprice,
           sale.invoicedate AS raw_invoicedate
    FROM retail_transactions sale
)
"""

# DuckDB maps letters one to one, so the sharp s is expanded by hand.
RETAIL_REVENUE_EXPORT = f"""
SELECT unnest(['csv', 'json']) AS export_format, invoiceno, description,
       upper(replace(stockcode || ' | ' || country, 'ß', 'ss')) AS label,
       quantity * unitprice AS revenue
FROM ({RETAIL_CLEAN_AND_REJECT}) WHERE status = 'clean'
"""
