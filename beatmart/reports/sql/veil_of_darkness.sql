-- uses: typed_searches
WITH lit AS (
    SELECT
        force_name,
        ode,
        hour(search_date) * 2 + minute(search_date) // 30 AS half_hour,
        timezone('UTC', timezone('Europe/London', search_date)) AS utc,
        2 * pi() * (dayofyear(utc) - 81) / 365 AS b,
        radians(23.45 * sin(b)) AS declination,
        hour(utc) * 60 + minute(utc) + 9.87 * sin(2 * b) - 7.53 * cos(b) - 1.5 * sin(b) AS minutes,
        degrees(asin(
            sin(radians(lat)) * sin(declination)
            + cos(radians(lat)) * cos(declination) * cos(radians(minutes / 4 + lon - 180))
        )) AS sun
    FROM typed_searches
    WHERE involved_person AND ode IS NOT NULL AND force_name IS NOT NULL
        AND search_date::TIME <> '00:00:00'
        AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
),
cells AS (
    SELECT
        force_name, ode, half_hour,
        count(*) FILTER (sun > -0.833) AS light,
        count(*) FILTER (sun < -6) AS dark
    FROM lit
    WHERE sun NOT BETWEEN -6 AND -0.833
    GROUP BY ALL
),
comparable AS (
    SELECT force_name, half_hour FROM cells GROUP BY ALL HAVING sum(light) > 0 AND sum(dark) > 0
),
baseline AS (
    SELECT force_name, half_hour, light AS base_light, dark AS base_dark
    FROM cells
    WHERE ode = 'White'
),
strata AS (
    SELECT
        *,
        light + dark + base_light + base_dark AS n,
        (light + base_dark) / n AS p,
        (dark + base_light) / n AS q,
        light * base_dark / n AS r,
        dark * base_light / n AS s
    FROM cells
    JOIN comparable USING (force_name, half_hour)
    LEFT JOIN baseline USING (force_name, half_hour)
    WHERE ode <> 'White'
),
estimates AS (
    SELECT
        force_name,
        ode,
        sum(light)::BIGINT AS light_searches,
        sum(dark)::BIGINT AS dark_searches,
        sum(r) / nullif(sum(s), 0) AS odds_ratio,
        CASE WHEN odds_ratio > 0 THEN 1.96 * sqrt(
            sum(p * r) / (2 * sum(r) ** 2)
            + sum(p * s + q * r) / (2 * sum(r) * sum(s))
            + sum(q * s) / (2 * sum(s) ** 2)
        ) END AS margin
    FROM strata
    GROUP BY force_name, ode
)
SELECT
    * EXCLUDE (margin),
    odds_ratio * exp(-margin) AS low,
    odds_ratio * exp(margin) AS high,
    CASE WHEN low > 1 THEN 'more by daylight' WHEN high < 1 THEN 'more in the dark'
        ELSE 'no evidence' END AS verdict
FROM estimates
