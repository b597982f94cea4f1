-- Each archived CSV line as a list of texts, and of the integers among them.
with split as (
    select [
        nullif(trim(field, '"'), '')
        for field in regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1)
    ] as text
    from hotel_csv_lines
    where line_no <> 1 and trim(raw_line, ' ') <> ''
)
select text,
    [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f as int), null) for f in text] as number
from split
