-- uses: typed_searches
SELECT * EXCLUDE (search_number, batch_month, loaded_at, is_arrest, raw) FROM typed_searches
