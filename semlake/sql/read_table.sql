SELECT * FROM orders ORDER BY o_orderkey LIMIT 100
