"""Chase rates, phase impacts and wickets worked out ball by ball from their definitions, in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

CENT = Decimal("0.01")
PHASES = {**dict.fromkeys(range(6), "pp"), **dict.fromkeys(range(6, 15), "mid"), **dict.fromkeys(range(15, 20), "death")}


def to_cents(value: Fraction) -> Decimal:
    """Two decimals, halves away from zero."""
    whole = int(abs(value) * 100 + Fraction(1, 2))
    return (Decimal(whole) * CENT).copy_sign(-1 if value < 0 and whole else 1)


def chase_rates(balls) -> list[tuple]:
    """(match_id, over_num, runs_needed, required_rr) at the start of every over of a chase."""
    chases = defaultdict(lambda: defaultdict(lambda: [None, 0]))
    for b in balls:
        if b["innings"] == 2:
            over = chases[b["match_id"]][int(b["over"] // 1)]
            score = b["final_or_needed_score"]
            over[0] = score if over[0] is None else over[0] if score is None else max(score, over[0])
            over[1] += b["runs_of_bat"] + b["extras"]
    rows = []
    for match, overs in chases.items():
        scored = 0
        for number in sorted(overs):
            target, runs = overs[number]
            needed = None if target is None else target - scored
            rate = None if needed is None or number >= 20 else min(Decimal(36), to_cents(Fraction(needed, 20 - number)))
            rows.append((match, number, needed, rate))
            scored += runs
    return rows


def _mean(values) -> Fraction | None:
    known = [Fraction(v) for v in values if v is not None]
    return sum(known) / len(known) if known else None


def phase_impacts(balls, *by: str) -> list[dict]:
    """Runs a bowler gave away per over in each phase, and how far that is below the rate to beat.

    The first innings is measured against its own run rate, ball by ball, and a
    chase against the rate required at the start of each over.
    """
    names = {"pp": "Powerplay", "mid": "Middle", "death": "Death"}
    required = {(match, over): rate for match, over, _, rate in chase_rates(balls)}
    given, overs, rates = defaultdict(list), defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for b in balls:
        if b["innings"] in (1, 2):
            over = (b["match_id"], int(b["over"] // 1))
            key = (b["bowler"], b["innings"], *(b[c] for c in by), names.get(PHASES.get(over[1])))
            parts = [b[c] for c in ("runs_of_bat", "extras", "legbyes", "byes")]
            runs = None if None in parts else parts[0] + parts[1] - parts[2] - parts[3]
            given[(b["bowler"], *over, b["innings"])].append(runs)
            overs[key][over].append(runs)
            score = b["final_or_needed_score"]
            rates[key].append(None if score is None else to_cents(Fraction(score, 20)))
    total = lambda runs: sum(r for r in runs if r is not None) if any(r is not None for r in runs) else None
    rows = []
    for key, bowled in overs.items():
        if key[1] == 1:
            base, runs = _mean(rates[key]), total([r for o in bowled.values() for r in o])
            impact = None if base is None or runs is None else base - Fraction(runs, len(bowled))
        else:
            of_over = {o: total(given[(key[0], *o, 2)]) for o in bowled}
            base, runs = _mean(required.get(o) for o in bowled), total(list(of_over.values()))
            impact = _mean(None if r is None or required.get(o) is None else required[o] - r for o, r in of_over.items())
        cost = None if runs is None else Fraction(runs, len(bowled))
        rows.append(dict(zip(("bowler", "innings", *by, "phase"), key))
                    | {"matches": len({match for match, _ in bowled}), "overs_bowled": len(bowled)}
                    | {name: None if x is None else to_cents(x)
                       for name, x in (("baseline", base), ("bowler_economy", cost), ("impact", impact))})
    return rows


def chase_economy(balls) -> list[dict]:
    """How far each bowler's chase overs stayed below the required rate, per over bowled."""
    required = {(match, over): rate for match, over, _, rate in chase_rates(balls)}
    given = defaultdict(lambda: defaultdict(list))
    for b in balls:
        if b["innings"] == 2:
            parts = [b[c] for c in ("runs_of_bat", "extras", "legbyes", "byes")]
            given[b["bowler"]][(b["match_id"], int(b["over"] // 1))] += [] if None in parts else [parts[0] + parts[1] - parts[2] - parts[3]]
    rows = []
    for bowler, overs in given.items():
        saved = [required[o] - sum(runs) for o, runs in overs.items() if runs and required[o] is not None]
        rows.append({"bowler": bowler, "matches": len({match for match, _ in overs}), "total_overs_bowled": len(overs),
                     "avg_over_impact": to_cents(Fraction(sum(saved)) / len(overs)) if saved else None})
    return rows


def _batter_values(averages) -> dict[str, list[Decimal]]:
    values = defaultdict(list)
    for name, average in averages:
        values[name].append(Decimal(10) if average is None else Decimal(repr(average)).quantize(CENT, ROUND_HALF_UP))
    return values


def valued_wickets(balls, averages) -> list[dict]:
    """Each credited dismissal with the batter's average, once for every entry of that batter; 10 without one."""
    names, values = {"pp": "Powerplay", "mid": "Middle", "death": "Death"}, _batter_values(averages)
    return [{c: b[c] for c in ("match_id", "match_no", "innings", "bowler", "player_dismissed", "wicket_type")}
            | {"phase": names.get(PHASES.get(int(b["over"] // 1))), "wicket_value": value}
            for b in balls if b["wicket_type"] in ("caught", "bowled", "lbw", "stumped")
            for value in values.get(b["player_dismissed"], [Decimal(10)])]


def wicket_totals(balls, averages, *by: str) -> list[dict]:
    """A bowler's credited wickets of named batters, with their value, per ``by`` and over bowled."""
    values = _batter_values(averages)
    overs, wickets = defaultdict(set), defaultdict(list)
    for b in balls:
        key = (*(b[c] for c in by), b["bowler"])
        overs[key].add((b["match_id"], b["innings"], b["over"] // 1))
        if b["wicket_type"] in ("caught", "bowled", "lbw", "stumped") and b["player_dismissed"] is not None:
            for value in values.get(b["player_dismissed"], [Decimal(10)]):
                wickets[key].append((b["match_id"], b["innings"], PHASES.get(int(b["over"] // 1)), value))
    rows = []
    for key, taken in wickets.items():
        total = sum(w[3] for w in taken)
        row = dict(zip((*by, "bowler"), key))
        row |= {"matches": len({w[0] for w in taken}), "total_wickets": len(taken),
                "wickets_1st_innings": sum(w[1] == 1 for w in taken), "wickets_2nd_innings": sum(w[1] == 2 for w in taken)}
        for innings, label in ((1, "1st"), (2, "2nd")):
            row |= {f"wickets_{p}_{label}": sum(w[1:3] == (innings, p) for w in taken) for p in ("pp", "mid", "death")}
        row |= {"total_wicket_value": total, "avg_wicket_quality": to_cents(Fraction(total) / len(taken)),
                "overs_bowled": len(overs[key]), "wicket_impact_per_over": to_cents(Fraction(total) / len(overs[key]))}
        rows.append(row)
    return rows


def _weighted(parts) -> Decimal | None:
    """The mean of (value, weight) pairs in cents; unknown values add nothing but weigh."""
    known = [Fraction(v) * w for v, w in parts if v is not None]
    return to_cents(sum(known) / sum(w for _, w in parts)) if known else None


def overall_impacts(balls, *by: str) -> list[dict]:
    """Bowlers with 15 overs or more, and their impact over both innings weighted by overs."""
    careers = defaultdict(lambda: defaultdict(list))
    for p in phase_impacts(balls, *by):
        careers[(*(p[c] for c in by), p["bowler"])][p["innings"]].append(p)
    rows = []
    for key, innings in careers.items():
        overs = {i: sum(p["overs_bowled"] for p in phases) for i, phases in innings.items()}
        if sum(overs.values()) >= 15:
            impact = _weighted([(_weighted([(p["impact"], p["overs_bowled"]) for p in phases]), overs[i]) for i, phases in innings.items()])
            rows.append(dict(zip((*by, "bowler"), key))
                        | {"total_matches": sum(p["matches"] for phases in innings.values() for p in phases),
                           "total_overs": sum(overs.values()), "weighted_overall_impact": impact})
    return rows


def _standard(values: list) -> list[float | None]:
    """Distances from the mean in population deviations."""
    known = [float(v) for v in values if v is not None]
    mean = sum(known) / len(known) if known else 0
    deviation = (sum((v - mean) ** 2 for v in known) / len(known)) ** 0.5 if known else 0
    return [None if v is None or not deviation else (float(v) - mean) / deviation for v in values]


def rankings(balls, averages, *by: str) -> list[dict]:
    """Qualified bowlers with a wicket, standardised among those of the same ``by`` values."""
    key = lambda row: (*(row[c] for c in by), row["bowler"])
    wickets, played, leagues = {key(w): w for w in wicket_totals(balls, averages, *by)}, defaultdict(set), defaultdict(list)
    for b in balls:
        played[key(b)].add(b["match_id"])
    for o in overall_impacts(balls, *by):
        if key(o) in wickets:
            leagues[key(o)[:-1]].append((o, wickets[key(o)]))
    rows = []
    for league in leagues.values():
        scores = zip(_standard([o["weighted_overall_impact"] for o, _ in league]), _standard([w["wicket_impact_per_over"] for _, w in league]))
        for (o, w), (economy, wicket) in zip(league, scores):
            both = None if economy is None or wicket is None else economy + wicket
            rows.append({c: o[c] for c in (*by, "bowler", "total_overs")}
                        | {c: w[c] for c in ("total_wickets", "wicket_impact_per_over", "avg_wicket_quality")}
                        | {"total_matches": len(played[key(o)]), "economy_impact": o["weighted_overall_impact"]}
                        | {name: None if z is None else round(z, 2) for name, z in (("z_economy", economy), ("z_wicket", wicket), ("combined_z_score", both))})
    return rows


def master_rows(balls, averages) -> list[dict]:
    """The ranking with each innings' plain mean over its phases, and wickets by innings and phase."""
    wickets, phases = {w["bowler"]: w for w in wicket_totals(balls, averages)}, defaultdict(list)
    for p in phase_impacts(balls):
        phases[p["bowler"], p["innings"]].append(p["impact"])
    rows = []
    for r in rankings(balls, averages):
        means = {name: _mean(phases[r["bowler"], innings])
                 for name, innings in (("first_innings_economy_diff", 1), ("second_innings_over_impact", 2))}
        row = {c: r[c] for c in ("bowler", "total_matches", "total_overs", "total_wickets", "avg_wicket_quality", "wicket_impact_per_over", "z_economy", "z_wicket")}
        rows.append(row | {name: None if m is None else to_cents(m) for name, m in means.items()}
                    | {c: v for c, v in wickets[r["bowler"]].items() if c.startswith(("wickets_pp", "wickets_mid", "wickets_death"))}
                    | {"combined_economy_impact": r["economy_impact"], "total_impact_score": r["combined_z_score"]})
    return rows


def add_worked_out_tables(con) -> None:
    """Creates the worked-out tables beside the given views; those named ``latest_`` are over the latest versions."""
    import pyarrow as pa
    balls = con.execute("SELECT * FROM deliveries ORDER BY received_at").to_arrow_table().to_pylist()
    averages = con.execute("SELECT Player, Average FROM batter_averages").fetchall()
    surfaces: dict[str, str] = {}
    for venue, surface in con.execute("SELECT venue_name, pitch_surface_type FROM venue_details").fetchall():
        if surface is not None:
            surfaces[venue] = min(surface, surfaces.get(venue, surface))
    for ball in balls:
        ball["pitch_surface_type"] = surfaces.get(ball["venue"])
    money = pa.decimal128(9, 2)
    rates = list(zip(*chase_rates(balls))) or [[]] * 4
    tables = {"chase_rates": pa.table({"match_id": pa.array(rates[0], pa.int64()), "over_num": pa.array(rates[1], pa.int32()),
                                       "runs_needed": pa.array(rates[2], pa.int64()), "required_rr": pa.array(rates[3], money)})}
    tables |= {name: pa.Table.from_pylist(rows) for name, rows in (
        ("wicket_totals", wicket_totals(balls, averages)), ("overall_impacts", overall_impacts(balls)), ("rankings", rankings(balls, averages)),
        ("rankings_by_season", rankings(balls, averages, "season")), ("master_rows", master_rows(balls, averages)))}
    phase_types = {"bowler": pa.string(), "innings": pa.int32(), "season": pa.int32(), "pitch_surface_type": pa.string(), "phase": pa.string(),
                   "matches": pa.int64(), "overs_bowled": pa.int64(), "baseline": money, "bowler_economy": money, "impact": money}

    def phases(balls, *by):
        return pa.Table.from_pylist(phase_impacts(balls, *by), schema=pa.schema(
            [(c, t) for c, t in phase_types.items() if c in by or c not in ("season", "pitch_surface_type")]))

    tables |= {"phase_impacts": phases(balls), "phase_impacts_by_season": phases(balls, "season"),
               "phase_impacts_by_surface": phases(balls, "pitch_surface_type"),
               "chase_economy": pa.Table.from_pylist(chase_economy(balls)),
               "valued_wickets": pa.Table.from_pylist(valued_wickets(balls, averages))}
    latest = list({(b["match_id"], b["innings"], b["ball_seq"]): b for b in balls}.values())
    rates = list(zip(*chase_rates(latest))) or [[]] * 4
    tables["latest_chase_rates"] = pa.table([pa.array(c, f.type) for c, f in zip(rates, tables["chase_rates"].schema)],
                                            names=tables["chase_rates"].column_names)
    tables["latest_master_rows"] = pa.Table.from_pylist(master_rows(latest, averages))
    for name, table in tables.items():
        for k, field in enumerate(table.schema):
            if pa.types.is_decimal(field.type):
                table = table.set_column(k, field.name, table.column(k).cast(pa.decimal128(18, 2) if field.name == "total_wicket_value" else money))
        con.register(f"_{name}", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}")
