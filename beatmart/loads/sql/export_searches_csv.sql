SELECT * EXCLUDE (loaded_at) FROM searches_raw
