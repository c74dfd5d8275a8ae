-- uses: declared_checks, check_violations
SELECT
    model, column_name, check_name,
    if(check_name = 'unique', count(row_count), coalesce(sum(row_count), 0))::BIGINT AS failures,
    count(row_count) = 0 AS passed
FROM declared_checks LEFT JOIN check_violations USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
