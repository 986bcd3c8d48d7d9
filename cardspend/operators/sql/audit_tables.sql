SELECT 'dim_date' AS table_name, count(*)::BIGINT AS row_count FROM dim_date
UNION ALL SELECT 'dim_holder', count(*) FROM dim_holder
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
UNION ALL SELECT 'fact_transaction', count(*) FROM fact_transaction
