SELECT DISTINCT o_orderstatus AS order_status, o_orderpriority AS order_priority FROM orders
