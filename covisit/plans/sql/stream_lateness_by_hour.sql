-- Per arrival hour: lines, lines with a numeric client clock, lines late by over an hour, largest lag.
WITH lines AS (
    SELECT date_trunc('hour', arrived_at) AS hour,
           TRY_CAST(trim(string_split(value, ',')[3], ' ') AS BIGINT) AS clock,
           (epoch_us(arrived_at) - TRY_CAST(trim(string_split(value, ',')[3], ' ') AS BIGINT) * 1000) / 1000000.0 AS lag
    FROM view_stream
)
SELECT CAST(hour AS TIMESTAMP) AS hour,
       count(*) AS lines,
       count(clock) AS clocked,
       count(*) FILTER (WHERE lag > 3600) AS late,
       max(lag) AS max_lag_seconds
FROM lines
GROUP BY hour
