select date '2017-01-01' + range::int as calendar_dt from range(730)
