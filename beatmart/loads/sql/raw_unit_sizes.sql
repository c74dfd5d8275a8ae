SELECT force_name, batch_month, count(*) AS raw_rows FROM searches_raw GROUP BY ALL
