-- Every time text in the data that can be read, with its value.
SELECT raw, try_strptime(replace(text, 'T', ' '), [
    '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
    '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
    '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'
]) AS order_time
FROM (
    SELECT raw, regexp_replace(raw, $PADDING, '', 'g') AS text
    FROM (SELECT order_datetime AS raw FROM order_lines UNION SELECT order_date FROM pos_export)
)
WHERE regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d(:\d\d)?)?') AND year(order_time) > 0
