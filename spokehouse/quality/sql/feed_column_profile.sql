select feed_name, file_date, column_name, count(*) as n_lines, count(*) - count(text) as n_missing,
    count(distinct text) as n_distinct, coalesce(max(length(text)), 0)::int as max_length
from ${feed_fields}
group by all
