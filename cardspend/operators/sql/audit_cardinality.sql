SELECT count(DISTINCT category_name)::BIGINT AS categories, count(DISTINCT merchant_name)::BIGINT AS merchants,
    count(DISTINCT holder_name)::BIGINT AS holders
FROM clean
