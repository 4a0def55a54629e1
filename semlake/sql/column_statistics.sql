SELECT 'region' AS table_name, 'r_regionkey' AS column_name, count(DISTINCT r_regionkey) AS cardinality, count(*) - count(r_regionkey) AS null_count FROM region
UNION ALL
SELECT 'region' AS table_name, 'r_name' AS column_name, count(DISTINCT r_name) AS cardinality, count(*) - count(r_name) AS null_count FROM region
UNION ALL
SELECT 'nation' AS table_name, 'n_nationkey' AS column_name, count(DISTINCT n_nationkey) AS cardinality, count(*) - count(n_nationkey) AS null_count FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_name' AS column_name, count(DISTINCT n_name) AS cardinality, count(*) - count(n_name) AS null_count FROM nation
UNION ALL
SELECT 'nation' AS table_name, 'n_regionkey' AS column_name, count(DISTINCT n_regionkey) AS cardinality, count(*) - count(n_regionkey) AS null_count FROM nation
UNION ALL
SELECT 'customer' AS table_name, 'c_custkey' AS column_name, count(DISTINCT c_custkey) AS cardinality, count(*) - count(c_custkey) AS null_count FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_name' AS column_name, count(DISTINCT c_name) AS cardinality, count(*) - count(c_name) AS null_count FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_nationkey' AS column_name, count(DISTINCT c_nationkey) AS cardinality, count(*) - count(c_nationkey) AS null_count FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_acctbal' AS column_name, count(DISTINCT c_acctbal) AS cardinality, count(*) - count(c_acctbal) AS null_count FROM customer
UNION ALL
SELECT 'customer' AS table_name, 'c_mktsegment' AS column_name, count(DISTINCT c_mktsegment) AS cardinality, count(*) - count(c_mktsegment) AS null_count FROM customer
UNION ALL
SELECT 'supplier' AS table_name, 's_suppkey' AS column_name, count(DISTINCT s_suppkey) AS cardinality, count(*) - count(s_suppkey) AS null_count FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_name' AS column_name, count(DISTINCT s_name) AS cardinality, count(*) - count(s_name) AS null_count FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_nationkey' AS column_name, count(DISTINCT s_nationkey) AS cardinality, count(*) - count(s_nationkey) AS null_count FROM supplier
UNION ALL
SELECT 'supplier' AS table_name, 's_acctbal' AS column_name, count(DISTINCT s_acctbal) AS cardinality, count(*) - count(s_acctbal) AS null_count FROM supplier
UNION ALL
SELECT 'part' AS table_name, 'p_partkey' AS column_name, count(DISTINCT p_partkey) AS cardinality, count(*) - count(p_partkey) AS null_count FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_name' AS column_name, count(DISTINCT p_name) AS cardinality, count(*) - count(p_name) AS null_count FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_brand' AS column_name, count(DISTINCT p_brand) AS cardinality, count(*) - count(p_brand) AS null_count FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_type' AS column_name, count(DISTINCT p_type) AS cardinality, count(*) - count(p_type) AS null_count FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_size' AS column_name, count(DISTINCT p_size) AS cardinality, count(*) - count(p_size) AS null_count FROM part
UNION ALL
SELECT 'part' AS table_name, 'p_retailprice' AS column_name, count(DISTINCT p_retailprice) AS cardinality, count(*) - count(p_retailprice) AS null_count FROM part
UNION ALL
SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, count(DISTINCT o_orderkey) AS cardinality, count(*) - count(o_orderkey) AS null_count FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_custkey' AS column_name, count(DISTINCT o_custkey) AS cardinality, count(*) - count(o_custkey) AS null_count FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderstatus' AS column_name, count(DISTINCT o_orderstatus) AS cardinality, count(*) - count(o_orderstatus) AS null_count FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_totalprice' AS column_name, count(DISTINCT o_totalprice) AS cardinality, count(*) - count(o_totalprice) AS null_count FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderdate' AS column_name, count(DISTINCT o_orderdate) AS cardinality, count(*) - count(o_orderdate) AS null_count FROM orders
UNION ALL
SELECT 'orders' AS table_name, 'o_orderpriority' AS column_name, count(DISTINCT o_orderpriority) AS cardinality, count(*) - count(o_orderpriority) AS null_count FROM orders
UNION ALL
SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, count(DISTINCT l_orderkey) AS cardinality, count(*) - count(l_orderkey) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, count(DISTINCT l_partkey) AS cardinality, count(*) - count(l_partkey) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_suppkey' AS column_name, count(DISTINCT l_suppkey) AS cardinality, count(*) - count(l_suppkey) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linenumber' AS column_name, count(DISTINCT l_linenumber) AS cardinality, count(*) - count(l_linenumber) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_quantity' AS column_name, count(DISTINCT l_quantity) AS cardinality, count(*) - count(l_quantity) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_extendedprice' AS column_name, count(DISTINCT l_extendedprice) AS cardinality, count(*) - count(l_extendedprice) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_discount' AS column_name, count(DISTINCT l_discount) AS cardinality, count(*) - count(l_discount) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_tax' AS column_name, count(DISTINCT l_tax) AS cardinality, count(*) - count(l_tax) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_returnflag' AS column_name, count(DISTINCT l_returnflag) AS cardinality, count(*) - count(l_returnflag) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_linestatus' AS column_name, count(DISTINCT l_linestatus) AS cardinality, count(*) - count(l_linestatus) AS null_count FROM lineitem
UNION ALL
SELECT 'lineitem' AS table_name, 'l_shipdate' AS column_name, count(DISTINCT l_shipdate) AS cardinality, count(*) - count(l_shipdate) AS null_count FROM lineitem
ORDER BY cardinality DESC, table_name, column_name
