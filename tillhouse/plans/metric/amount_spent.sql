SELECT customerid, sum(amount) AS amount_spent FROM {valid_lines} GROUP BY customerid
