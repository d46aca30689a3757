-- One bar per ticker and date; the ticker is the file name before '_us_d.csv', upper-cased.
SELECT DISTINCT upper(regexp_extract(file_name, '^(.*)_us_d\.csv$', 1)) AS symbol,
       date, open, high, low, close, volume
FROM daily_bars
WHERE ends_with(file_name, '_us_d.csv') AND length(file_name) > length('_us_d.csv')
