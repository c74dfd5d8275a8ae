-- uses: due_units
SELECT * FROM due_units
EXCEPT
SELECT force_name, batch_month FROM load_log WHERE endpoint = 'stop_search'
