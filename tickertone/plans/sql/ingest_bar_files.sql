WITH split AS (
    SELECT *, string_split(csv_line, ',') AS fields
    FROM bar_lines WHERE csv_line IS DISTINCT FROM 'Date,Adj Close,Close,High,Low,Open,Volume'
), checked AS (
    SELECT *,
        CASE WHEN len(fields) IS DISTINCT FROM 7 THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}') OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT list_bool_and(list_transform(fields[2:6], lambda price: regexp_full_match(price, '-?\d+(\.\d+)?|NaN|')))
                OR NOT regexp_full_match(fields[7], '\d{1,18}|NaN|') THEN 'bad_number' END AS reason,
        CASE WHEN reason IS NULL THEN list_transform(fields, lambda field: nullif(nullif(field, ''), 'NaN')) END AS bar
    FROM split
)
SELECT line_id, symbol,
    coalesce(reason, if(row_number() OVER newest_first = 1, 'loaded', 'superseded')) AS line_status,
    bar[1]::DATE AS trade_date, bar[2]::DOUBLE AS adj_close, bar[3]::DOUBLE AS close_price, bar[4]::DOUBLE AS high_price,
    bar[5]::DOUBLE AS low_price, bar[6]::DOUBLE AS open_price, bar[7]::BIGINT AS volume
FROM checked
WINDOW newest_first AS (PARTITION BY symbol, bar[1] ORDER BY fetched_at DESC, line_id DESC)
