-- Clean bars with window-2 forward means (bars i+4 and i+5), per ticker.
WITH bars AS (
    SELECT DISTINCT upper(regexp_extract(file_name, '^(.*)_us_d\.csv$', 1)) AS symbol,
           date, open, high, low, close, volume
    FROM daily_bars
    WHERE ends_with(file_name, '_us_d.csv') AND length(file_name) > length('_us_d.csv')
)
SELECT *,
       CASE WHEN count(open) OVER w = 2 THEN avg(open) OVER w END AS rolling_open,
       CASE WHEN count(high) OVER w = 2 THEN avg(high) OVER w END AS rolling_high,
       CASE WHEN count(low) OVER w = 2 THEN avg(low) OVER w END AS rolling_low,
       CASE WHEN count(close) OVER w = 2 THEN avg(close) OVER w END AS rolling_close,
       CASE WHEN count(volume) OVER w = 2 THEN avg(volume) OVER w END AS rolling_volume
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 FOLLOWING AND 5 FOLLOWING)
