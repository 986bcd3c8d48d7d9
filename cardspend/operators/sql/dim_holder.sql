SELECT * FROM dim_holder
