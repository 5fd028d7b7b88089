-- Daily data-quality counts by arrival date.
SELECT CAST(received_time AS DATE) AS received_date,
       count(*) AS "rows",
       count(*) - count(DISTINCT (event_id, user_id, event_time, received_time, event_name, app_version, parameters)) AS repeated_rows,
       count(*) FILTER (WHERE NOT payload_valid) AS invalid_payloads,
       count(*) FILTER (WHERE epoch(received_time) - epoch(event_time) > 3600) AS late_rows,
       count(*) FILTER (WHERE received_time < event_time) AS early_rows,
       count(*) FILTER (WHERE event_time < TIMESTAMP '2026-02-01 00:00:00' OR event_time > TIMESTAMP '2027-01-01 00:00:00') AS out_of_window,
       count(*) FILTER (WHERE app_version = 'dashboards_test') AS test_rows,
       count(*) FILTER (WHERE event_name <> lower(trim(event_name))) AS odd_names
FROM evt GROUP BY 1
