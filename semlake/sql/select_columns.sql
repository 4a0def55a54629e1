SELECT c_custkey AS customer_key, c_name AS customer_name, c_mktsegment AS segment FROM customer
