"""Second offers, roster changes, priorities, joined people and exact sums against plain loops.

All names, addresses and phone numbers are made up for the tests.
"""

import random
from collections import defaultdict

import pytest

from roster_engine.config import RunConfig
from roster_engine.operators import assign, people, resolve, volunteers
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources.tables import type_signup_export
from tests.helpers import catalog_df, export_df, rules_df

TASKS = ["Gate (Arena)", "gate (Arena)", "Water (Arena)", "Desk (Hotel)"]
CLOCKS = ["9:00 AM", "1:00 PM"]
DATES = ["2025/07/05", "2025/07/06", None]


def made_up_season(n=600, seed=4):
    draw = random.Random(seed)
    export = []
    for i in range(n):
        who = f"P{draw.randrange(60)}"
        export.append(dict(
            row_no=i, who=who, first_name=draw.choice([who, None]) if who == "P1" else who, email=f"{who}@example.org",
            task=draw.choice(TASKS), date=draw.choice(DATES[:2] * 5 + DATES[2:]), start_time=draw.choice(CLOCKS), end_time="5:00 PM",
            signup_time_gmt=f"2025/0{draw.randrange(5, 8)}/1{draw.randrange(9)} 08:0{draw.randrange(9)}:00", hours_tracking="1",
        ))
    catalog = [
        dict(catalog_row=i, task=draw.choice(TASKS), job_location=draw.choice(["Arena", "ARENA", "hotel"]), date=draw.choice(DATES[:2]),
             start_time=draw.choice(CLOCKS), end_time="4:00 PM", spots=draw.randrange(-1, 30))
        for i in range(24)
    ]
    return export, catalog


@pytest.fixture(scope="module")
def season(spark):
    export, catalog = made_up_season()
    rules = rules_df(spark, [(1, "Arena", "Arena"), (2, "Hotel", "Hotel")])
    build = lambda config: StaffingPlan(spark, type_signup_export(export_df(spark, export)), catalog_df(spark, catalog), rules, config)
    return build


def assigned(signups, catalog, order):
    """Slots (catalog_row, copy_no) with their sign-up's row or None, filled one by one."""
    key = lambda r, place: (r["date"], place.lower(), r["start_time"], r["task"].lower())
    waiting = defaultdict(list)
    for row in sorted(signups, key=order):
        waiting[key(row, row["task"][row["task"].index("(") + 1 : -1])].append(row)
    slots = sorted(catalog, key=lambda c: (c["job_location"], c["task"], c["catalog_row"]))
    return {
        (c["catalog_row"], n): (c, waiting[key(c, c["job_location"])].pop(0) if waiting[key(c, c["job_location"])] else None)
        for c in slots for n in range(1, c["spots"] + 1)
    }


def alphabetical(row):
    return row["task"], row["first_name"] or " ", row["row_no"]


def by_time(row):
    return row["signup_time_gmt"], row["row_no"]


@pytest.mark.parametrize("priority, order", [(None, alphabetical), (assign.FIRST_COME, by_time)])
def test_assignment_and_its_changes(season, priority, order):
    plan = season(RunConfig(priority=priority))
    export, catalog = made_up_season()
    now = assigned(export, catalog, order)
    found = {(r.catalog_row, r.copy_no): r.row_no for r in assign.slot_assignments(plan.pairs).collect()}
    assert found == {slot: row and row["row_no"] for slot, (_, row) in now.items()}

    since = "2025/07/12"
    before = assigned([r for r in export if r["signup_time_gmt"] < since], catalog, order)
    has, had = ({row["row_no"] for _, row in run.values() if row} for run in (now, before))
    wanted = {r: "gained" for r in has - had} | {r: "lost" for r in had - has}
    assert {r.row_no: r.change for r in plan.roster_changes(since).collect()} == wanted
    # Nobody who came first can lose a slot to somebody who came later.
    assert set(wanted.values()) == ({"gained"} if priority else {"gained", "lost"})


def test_second_offers(season):
    plan = season(RunConfig())
    export, catalog = made_up_season()
    slots = assigned(export, catalog, alphabetical)
    person = lambda row: (row["who"], row["first_name"], row["date"])
    taken = {row["row_no"] for _, row in slots.values() if row}
    served = {person(row) for _, row in slots.values() if row}
    free = defaultdict(list)
    for slot, (shift, row) in sorted(slots.items(), key=lambda item: item[0]):
        if row is None:
            free[shift["date"], shift["start_time"], shift["job_location"].lower()].append(slot)
    wanted = {}
    for row in sorted(export, key=by_time):
        if row["row_no"] in taken or person(row) in served or row["date"] is None:
            continue
        served.add(person(row))  # only the first wish of a day counts, also if it finds no slot
        wish = free[row["date"], row["start_time"], row["task"][row["task"].index("(") + 1 : -1].lower()]
        if wish:
            wanted[row["row_no"]] = wish.pop(0)
    found = plan.waitlist_placements().collect()
    assert {r.row_no: (r.catalog_row, r.copy_no) for r in found} == wanted and wanted
    assert len({(r.id, r.date) for r in found}) == len(found)


def test_people_are_joined_through_chains_and_crowds(spark):
    draw = random.Random(9)
    rows = [(f"{i:04}", "Ann ", f" A{i // 2}@x.org", f"({(i + 1) // 2}) 5") for i in range(60)]  # a chain
    rows += [(f"c{i:04}", "bo", "NONE", "+1 555") for i in range(3000)]  # a crowd with one phone
    rows += [("d1", "Bo", "none", "1-555"), ("d2", "Al", "none", "1555"), ("d3", " ", "a1@x.org", "1555"), ("d4", "Straße", "q@x", None)]
    rows += [("d5", "STRASSE", "Q@X ", ""), ("d6", "bo", "none ", "none"), ("d7", "bo", "NONE", None)]
    rows += [(f"r{i:03}", draw.choice("xyz"), f"{draw.randrange(90)}@y", str(draw.randrange(90))) for i in range(150)]
    draw.shuffle(rows)
    top = {row[0]: row[0] for row in rows}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    holders = {}
    for i, name, email, phone in rows:
        name, email, digits = name.casefold().strip(" "), email.casefold().strip(" "), "".join(c for c in phone or "" if c.isdigit())
        for value in [("email", email)] * (email not in ("", "none")) + [("phone", digits)] * bool(digits):
            if name:
                low, high = sorted((find(i), find(holders.setdefault((name, value), i))))
                top[high] = low
    signups = spark.createDataFrame(rows * 2, "id string, first_name string, email string, phone string").repartition(5)
    found = {r.id: (r.person_id, r.ids) for r in resolve.resolved_people(signups).collect()}
    sizes = defaultdict(int)
    for i in top:
        sizes[find(i)] += 1
    assert found == {i: (find(i), sizes[find(i)]) for i in top}
    assert sizes["0000"] == 60 and sizes["c0000"] == 3001


def test_sums_hold_any_hours_and_do_not_depend_on_order(spark):
    hours = [0.1, 0.2, 12345678901234567890123.0, None, 1e300, 0.3, 2.5e14, 0.125] * 50
    sums = set()
    for seed in range(3):
        random.Random(seed).shuffle(hours)
        rows = [("big", "a", "b", h) for h in hours] + [("small", "a", "b", h) for h in hours if h and h < 1] + [("none", "a", "b", None)]
        table = spark.createDataFrame(rows, "id string, first_name string, last_name string, hours_tracking double")
        totals = {r.id: (r.hours_worked, r.num_shifts) for r in people.person_totals(table.repartition(7)).collect()}
        sums.add(tuple(sorted(totals.items())))
        assert people.workload_averages(table).first().avg_shifts == 550 / 3
    assert len(sums) == 1
    assert totals["small"] == (36.25, 200) and totals["none"] == (0.0, 0) and totals["big"][0] == pytest.approx(5e301)


def stored_columns(spark, table):
    """Columns of the written tables that a result reads, if they are stored by column."""
    return {c for file in table.inputFiles() for c in spark.read.parquet(file).columns}


def test_written_tables_hold_only_what_a_report_needs(spark, season):
    plan = season(RunConfig())
    assert {"row_no", "_place"} & stored_columns(spark, assign.slot_assignments(plan.pairs))
    assert "id" not in stored_columns(spark, plan.pairs)
    view = stored_columns(spark, plan.signup_log_view())
    assert "signup_time" in view and not view & {"description", "who", "id"}


def test_people_keep_their_ids_when_rows_move_without_them(season):
    plan = season(RunConfig())
    wanted = {r.row_no: r.id for r in plan.signups.select("row_no", "id").collect()}
    for table in (plan.roster, plan.roster_rows, plan.signup_log(), plan.waitlist_placements()):
        found = table.where("row_no IS NOT NULL").select("row_no", "id").collect()
        assert found and all(r.id == wanted[r.row_no] for r in found)


def test_people_turned_away_are_gathered_once(season):
    fairness = season(RunConfig()).waitlist_fairness()
    assert fairness.count() and not [f for f in fairness.inputFiles() if "/ordered-" in f]


def test_taken_slots_bring_no_catalog_text_to_their_sign_up(season):
    taken = season(RunConfig()).matched.where("row_no IS NOT NULL")
    assert taken.where("task IS NOT NULL").count() and not taken.where("slot_task IS NOT NULL OR slot_date IS NOT NULL").count()


def test_schedules_are_gathered_without_hashes(season):
    schedules = volunteers.volunteer_schedules(season(RunConfig()).roster)
    plan = schedules._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [email#" in plan and "Aggregate [id#" not in plan
