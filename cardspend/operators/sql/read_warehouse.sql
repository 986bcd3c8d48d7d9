SELECT 'dim_date' AS table_name, count(*)::BIGINT AS row_count, 0::BIGINT AS orphans FROM dim_date
UNION ALL SELECT 'dim_holder', count(*), 0 FROM dim_holder
UNION ALL SELECT 'dim_category', count(*), 0 FROM dim_category
UNION ALL SELECT 'dim_merchant', count(*), 0 FROM dim_merchant
UNION ALL SELECT 'fact_transaction', count(*), 0 FROM fact_transaction
