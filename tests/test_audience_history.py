from datetime import date, timedelta

from spokehouse.periods import Period
from spokehouse.plans.audience_history import audience_history, update_audiences
from tests.builders import bag, customer, day, order, values

CAR_OWNER_ATTRIBUTES = {
    "owns_car": True,
    "deceased_indicator": "N",
    "wealth_segment": "Affluent",
}


def spans(history_df) -> list[tuple]:
    return [
        (c, str(entry_date), exit_date and str(exit_date))
        for _, c, entry_date, exit_date in bag(history_df)
    ]


def test_senior_professional_enters_audience_on_36th_birthday(build):
    birth_dates = [
        "1950-01-01",
        "1864-02-29",
        "1864-12-31",
        "1865-01-01",
        "1800-01-01",
        None,
    ]
    shop = build.shop(
        [
            customer(n, "IT", job_title="Senior", dob=d)
            for n, d in enumerate(birth_dates)
        ]
    )
    history_df = audience_history(shop, Period(day("1900-01-01"), day("1900-12-31")))
    entry_dates = {1: "1900-03-01", 2: "1900-12-31", 4: "1900-01-01"}
    assert spans(history_df) == [(*entry, None) for entry in entry_dates.items()]


def test_car_owner_exits_on_online_order_and_reenters_after_inactive_year(build):
    order_dates = {
        1: ["2019-02-28", "2019-02-28", "2020-03-02", "2022-01-01", None],
        2: ["2018-01-01", "2019-01-02"],
        3: ["2020-02-29"],
    }
    orders = [
        order(10 * c + n, c, d)
        for c in order_dates
        for n, d in enumerate(order_dates[c])
    ]
    orders += [order(90, 4, "2019-06-01", online=False), order(91, None, "2019-06-01")]
    shop = build.shop(
        [*(customer(n, **CAR_OWNER_ATTRIBUTES) for n in (1, 2, 3, 4)), customer(5)],
        orders=orders,
    )
    assert spans(
        audience_history(shop, Period(day("2019-01-01"), day("2021-03-01")))
    ) == [
        (1, "2019-01-01", "2019-02-28"),
        (1, "2020-03-01", "2020-03-02"),
        (2, "2020-01-03", None),
        (3, "2019-01-01", "2020-02-29"),
        (3, "2021-03-01", None),
        (4, "2019-01-01", None),
    ]


def test_later_run_backfills_missed_days_through_today(spark, build, tmp_path):
    orders = [order(1, 1, "2018-05-05"), order(2, 1, date.today() + timedelta(5))]
    shop = build.shop([customer(1, **CAR_OWNER_ATTRIBUTES)], orders=orders)
    update_audiences(shop, str(tmp_path), day("2018-06-01"))
    assert spark.read.parquet(f"{tmp_path}/lapsed_car_owners").isEmpty()
    history_df = update_audiences(shop, str(tmp_path))
    assert spans(history_df) == [
        (1, "2017-01-01", "2018-05-05"),
        (1, "2019-05-06", None),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/lapsed_car_owners"), "customer_id"
    ) == [1]
