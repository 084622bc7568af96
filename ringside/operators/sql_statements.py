"""Independent SQL statements of what the cleaning, bout and history queries return.

They are written for DuckDB over the raw tables registered as views under
their own names, and serve as test oracles: the history queries are stated
as inequality self-joins (``h.date < t.date``), not windows, so they share no
logic with the Spark implementation.
"""

# Any run of Unicode white space, as Java's (?U)\s matches it.
_WS = r"'[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"


def _squish(col: str) -> str:
    return f"trim(regexp_replace({col}, {_WS}, ' ', 'g'))"


def _key(col: str) -> str:
    return f"lower({_squish(col)})"


def _clock(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '\\d+:\\d{{1,2}}') THEN "
            f"TRY_CAST(split_part({t}, ':', 1) AS INTEGER) * 60 + "
            f"TRY_CAST(split_part({t}, ':', 2) AS INTEGER) END")


def _part(col: str, i: int) -> str:
    parts = f"string_split(trim({col}), ' of ')"
    return f"CASE WHEN len({parts}) = 2 THEN TRY_CAST({parts}[{i}] AS DOUBLE) END"


_FAMILIES = ["total_str", "sig_str", "td", "head", "body", "leg", "distance", "clinch", "ground"]
_MEASURES = ([f"{f}_{s}" for f in _FAMILIES for s in ("landed", "attempted")]
             + ["knockdowns", "sub_attempted", "reversals", "control_time"])

EVENTS_CTE = f"""
ev_typed AS (
  SELECT {_key('event')} AS event,
         CAST(try_strptime(trim(date), '%B %d, %Y') AS DATE) AS date, scraped_at, url
  FROM event_details),
ev AS (
  SELECT event, date FROM (
    SELECT *, row_number() OVER (PARTITION BY event ORDER BY scraped_at, url, date) AS rn
    FROM ev_typed WHERE event IS NOT NULL AND date IS NOT NULL) WHERE rn = 1)"""

RESULTS_CTE = f"""
divisions(name, pounds) AS (VALUES ('Flyweight', 125), ('Bantamweight', 135),
  ('Featherweight', 145), ('Lightweight', 155), ('Welterweight', 170),
  ('Middleweight', 185), ('Light Heavyweight', 205)),
labels AS (
  SELECT name || ' Bout' AS label, pounds FROM divisions
  UNION ALL SELECT 'GCL ' || name || ' Title Bout', pounds FROM divisions
  UNION ALL SELECT 'GCL Interim ' || name || ' Title Bout', pounds FROM divisions),
res_typed AS (
  SELECT r.url, r.scraped_at, r.outcome AS raw_outcome, r.weightclass AS raw_wc,
    {_key('r.event')} AS event, {_key('r.bout')} AS bout,
    CASE WHEN r.outcome = 'W/L' THEN 1 ELSE 0 END AS outcome,
    l.pounds AS weightclass,
    CASE WHEN contains({_key('r.method')}, 'decision') THEN 'decision'
         ELSE {_key('r.method')} END AS method,
    TRY_CAST(trim(r.round) AS INTEGER) AS round,
    {_clock('r.time')} AS time,
    {_squish("string_split_regex(r.bout, ' vs. ')[1]")} AS fighter_a,
    {_squish("string_split_regex(r.bout, ' vs. ')[2]")} AS fighter_b
  FROM fight_results r LEFT JOIN labels l ON l.label = r.weightclass),
res AS (
  SELECT url, event, bout, outcome, weightclass, method, round, time, fighter_a, fighter_b,
         date, total_time FROM (
    SELECT t.*, e.date,
      COALESCE(t.time + (t.round - 1) * 300, (2 * t.round - 1) * 300) AS total_time,
      row_number() OVER (PARTITION BY t.url ORDER BY t.scraped_at, t.event, t.bout,
                         t.outcome, t.weightclass, t.method, t.round, t.time) AS rn
    FROM res_typed t JOIN ev e ON e.event = t.event
    WHERE t.raw_outcome IS NOT NULL AND t.raw_wc IS NOT NULL AND t.bout IS NOT NULL
      AND t.event IS NOT NULL AND t.raw_outcome NOT IN ('D/D', 'NC/NC')
      AND t.weightclass IS NOT NULL
      AND COALESCE(t.method, '') NOT IN ('dq', 'tko - doctor''s stoppage'))
  WHERE rn = 1)"""

PROFILES_CTE = f"""
prof_typed AS (
  SELECT {_squish('fighter')} AS fighter,
    TRY_CAST(regexp_extract(trim(height), '^(\\d+)''\\s*(\\d+)"$', 1) AS DOUBLE) * 12
      + TRY_CAST(regexp_extract(trim(height), '^(\\d+)''\\s*(\\d+)"$', 2) AS DOUBLE) AS height,
    TRY_CAST(regexp_extract(trim(weight), '^(\\d+(\\.\\d+)?)\\s*lbs\\.?$', 1) AS DOUBLE) AS weight,
    TRY_CAST(regexp_extract(trim(reach), '^(\\d+(\\.\\d+)?)"$', 1) AS DOUBLE) AS reach,
    CAST(try_strptime(trim(dob), '%b %d, %Y') AS DATE) AS dob,
    dob AS raw_dob, scraped_at, url
  FROM fighter_tott),
prof AS (
  SELECT fighter, height, weight, reach, dob FROM (
    SELECT *, row_number() OVER (PARTITION BY fighter ORDER BY scraped_at, url) AS rn
    FROM prof_typed
    WHERE fighter IS NOT NULL AND length(raw_dob) > 3 AND height IS NOT NULL
      AND weight IS NOT NULL AND reach IS NOT NULL AND dob IS NOT NULL)
  WHERE rn = 1)"""

_ROUND_PARTS = ",\n    ".join(
    [f"{_part(f, 1)} AS {f}_landed, {_part(f, 2)} AS {f}_attempted" for f in _FAMILIES]
)
ROUNDS_CTE = f"""
rnd_raw AS (SELECT DISTINCT * FROM fight_stats),
rnd_typed AS (
  SELECT {_key('event')} AS event, {_key('bout')} AS bout,
    TRY_CAST(regexp_extract(trim(round), '^Round\\s+(\\d+)$', 1) AS INTEGER) AS round,
    {_squish('fighter')} AS fighter,
    TRY_CAST(trim(kd) AS DOUBLE) AS knockdowns,
    TRY_CAST(trim(sub_att) AS DOUBLE) AS sub_attempted,
    TRY_CAST(trim(rev) AS DOUBLE) AS reversals,
    CAST({_clock('ctrl')} AS DOUBLE) AS control_time,
    {_ROUND_PARTS}
  FROM rnd_raw),
rnd AS (
  SELECT * FROM rnd_typed WHERE {' AND '.join(f'{c} IS NOT NULL' for c in
      ['event', 'bout', 'round', 'fighter'] + _MEASURES)})"""

_SUMS = ", ".join(f"sum(r.{m}) AS {m}" for m in _MEASURES)
TOTALS_CTE = f"""
sides AS (
  SELECT event, bout, url, date, method, fighter_a AS fighter, fighter_b AS opponent,
         outcome, 0 AS side FROM res WHERE fighter_a IS NOT NULL
  UNION ALL
  SELECT event, bout, url, date, method, fighter_b, fighter_a, 1 - outcome, 1
  FROM res WHERE fighter_b IS NOT NULL),
best_side AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event, bout, fighter ORDER BY url, side) AS rn
    FROM sides) WHERE rn = 1),
totals AS (
  SELECT s.event, s.bout, s.fighter, s.opponent, s.date, s.method, s.outcome, s.url, {_SUMS}
  FROM rnd r JOIN best_side s ON s.event = r.event AND s.bout = r.bout AND s.fighter = r.fighter
  GROUP BY s.event, s.bout, s.fighter, s.opponent, s.date, s.method, s.outcome, s.url)"""

SIDES_CTE = """
kept AS (
  SELECT t.*, p.height, p.weight, p.reach,
    datediff('day', p.dob, t.date) / 365.25 AS age,
    q.height AS opponent_height, q.weight AS opponent_weight, q.reach AS opponent_reach,
    datediff('day', q.dob, t.date) / 365.25 AS opponent_age,
    o.sig_str_landed AS opponent_sig_str_landed,
    o.sig_str_attempted AS opponent_sig_str_attempted
  FROM totals t
  JOIN totals o ON o.event = t.event AND o.bout = t.bout AND o.fighter = t.opponent
  JOIN prof p ON p.fighter = t.fighter
  JOIN prof q ON q.fighter = t.opponent)"""

CHAIN = ",".join([EVENTS_CTE, RESULTS_CTE, PROFILES_CTE, ROUNDS_CTE, TOTALS_CTE, SIDES_CTE])

CLEAN_EVENTS_SQL = f"WITH {EVENTS_CTE}\nSELECT event, date FROM ev"

CLEAN_RESULTS_SQL = f"WITH {EVENTS_CTE},{RESULTS_CTE}\nSELECT * FROM res"

CLEAN_PROFILES_SQL = f"WITH {PROFILES_CTE}\nSELECT * FROM prof"

CLEAN_ROUNDS_SQL = f"""WITH {ROUNDS_CTE}
SELECT event, bout, round, fighter, knockdowns, sub_attempted, reversals, control_time,
  {', '.join(f'{f}_landed, {f}_attempted' for f in _FAMILIES)}
FROM rnd"""

BOUT_SIDE_TOTALS_SQL = f"""WITH {EVENTS_CTE},{RESULTS_CTE},{ROUNDS_CTE},{TOTALS_CTE}
SELECT event, bout, fighter, opponent, date, method, outcome, {', '.join(_MEASURES)}
FROM totals"""

BOUT_SIDES_WITH_PROFILES_SQL = f"""WITH {CHAIN}
SELECT event, bout, fighter, opponent, date, outcome, method, weight, height, reach, age,
  opponent_weight, opponent_height, opponent_reach, opponent_age
FROM kept"""

BOUT_DURATIONS_SQL = f"""WITH {EVENTS_CTE},{RESULTS_CTE}
SELECT url, round, time, total_time FROM res"""

FIGHTER_WEIGHT_CLASSES_SQL = f"""WITH {PROFILES_CTE}
SELECT fighter, weight,
  CASE WHEN weight <= 125 THEN 'flyweight' WHEN weight <= 135 THEN 'bantamweight'
       WHEN weight <= 145 THEN 'featherweight' WHEN weight <= 155 THEN 'lightweight'
       WHEN weight <= 170 THEN 'welterweight' WHEN weight <= 185 THEN 'middleweight'
       WHEN weight <= 205 THEN 'light_heavyweight' ELSE 'heavyweight' END AS weight_class
FROM prof"""

_PAST = "h.fighter = t.fighter AND h.date < t.date"
_RECENT = "h.date >= t.date - INTERVAL 730 DAY"

CAREER_RECORD_SQL = f"""WITH {CHAIN}
SELECT t.event, t.bout, t.fighter, t.date,
  CAST(count(CASE WHEN h.outcome = 1 THEN 1 END) AS DOUBLE) AS wins,
  CAST(count(CASE WHEN h.outcome = 0 THEN 1 END) AS DOUBLE) AS losses,
  CAST(count(CASE WHEN h.outcome = 1 AND {_RECENT} THEN 1 END) AS DOUBLE) AS recent_wins,
  CAST(count(CASE WHEN h.outcome = 0 AND {_RECENT} THEN 1 END) AS DOUBLE) AS recent_losses,
  CASE WHEN count(h.outcome) = 0 THEN 0.0
       ELSE count(CASE WHEN h.outcome = 1 THEN 1 END) / count(h.outcome) END AS win_ratio
FROM kept t LEFT JOIN kept h ON {_PAST}
GROUP BY t.event, t.bout, t.fighter, t.date"""


def _method_cols(group: str, text: str) -> str:
    w = f"count(CASE WHEN h.method = '{text}' AND h.outcome = 1 THEN 1 END)"
    lo = f"count(CASE WHEN h.method = '{text}' AND h.outcome = 0 THEN 1 END)"
    rw = f"count(CASE WHEN h.method = '{text}' AND h.outcome = 1 AND {_RECENT} THEN 1 END)"
    rl = f"count(CASE WHEN h.method = '{text}' AND h.outcome = 0 AND {_RECENT} THEN 1 END)"
    return f"""CAST({w} AS DOUBLE) AS {group}_wins, CAST({lo} AS DOUBLE) AS {group}_losses,
  CASE WHEN {w} + {lo} = 0 THEN 0.0 ELSE {w} / ({w} + {lo}) END AS {group}_win_ratio,
  CASE WHEN {w} + {lo} = 0 THEN 0.0 ELSE {lo} / ({w} + {lo}) END AS {group}_loss_ratio,
  CAST({rw} AS DOUBLE) AS recent_{group}_wins, CAST({rl} AS DOUBLE) AS recent_{group}_losses"""


METHOD_RECORD_SQL = f"""WITH {CHAIN}
SELECT t.event, t.bout, t.fighter, t.date,
  {_method_cols('ko', 'ko/tko')},
  {_method_cols('sub', 'submission')},
  {_method_cols('dec', 'decision')}
FROM kept t LEFT JOIN kept h ON {_PAST}
GROUP BY t.event, t.bout, t.fighter, t.date"""

# Career and recent means of three direct measures and the landed differential.
CAREER_MEANS_SQL = f"""WITH {CHAIN},
k AS (SELECT *,
  CASE WHEN sig_str_landed + opponent_sig_str_landed = 0 THEN 0.0
       ELSE (sig_str_landed - opponent_sig_str_landed)
            / (sig_str_landed + opponent_sig_str_landed) END AS sig_str_landed_diff,
  opponent_sig_str_landed AS sig_str_absorbed FROM kept)
SELECT t.event, t.bout, t.fighter, t.date,
  COALESCE(avg(h.sig_str_landed), 0.0) AS avg_sig_str_landed,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.sig_str_landed END), 0.0) AS recent_avg_sig_str_landed,
  COALESCE(avg(h.sig_str_attempted), 0.0) AS avg_sig_str_attempted,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.sig_str_attempted END), 0.0)
    AS recent_avg_sig_str_attempted,
  COALESCE(avg(h.td_landed), 0.0) AS avg_td_landed,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.td_landed END), 0.0) AS recent_avg_td_landed,
  COALESCE(avg(h.knockdowns), 0.0) AS avg_knockdowns,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.knockdowns END), 0.0) AS recent_avg_knockdowns,
  COALESCE(avg(h.control_time), 0.0) AS avg_control_time,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.control_time END), 0.0) AS recent_avg_control_time,
  COALESCE(avg(h.sig_str_landed_diff), 0.0) AS avg_sig_str_landed_diff,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.sig_str_landed_diff END), 0.0)
    AS recent_avg_sig_str_landed_diff,
  COALESCE(avg(h.sig_str_absorbed), 0.0) AS avg_sig_str_absorbed,
  COALESCE(avg(CASE WHEN {_RECENT} THEN h.sig_str_absorbed END), 0.0)
    AS recent_avg_sig_str_absorbed
FROM k t LEFT JOIN k h ON {_PAST}
GROUP BY t.event, t.bout, t.fighter, t.date"""

DAYS_SINCE_LAST_BOUT_SQL = f"""WITH {CHAIN}
SELECT t.event, t.bout, t.fighter, t.date,
  CAST(datediff('day', max(h.date), t.date) AS INTEGER) AS gap_days
FROM kept t LEFT JOIN kept h ON {_PAST}
GROUP BY t.event, t.bout, t.fighter, t.date"""

FEATURE_DROP_REPORT_SQL = f"""WITH {EVENTS_CTE},{RESULTS_CTE},{PROFILES_CTE},{ROUNDS_CTE},{TOTALS_CTE},
both_sides AS (
  SELECT event, bout, fighter_a AS fighter, fighter_b AS opponent FROM res
  UNION ALL SELECT event, bout, fighter_b, fighter_a FROM res),
judged AS (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM totals x WHERE x.event = s.event AND x.bout = s.bout
                     AND x.fighter = s.fighter) THEN 'own_rounds'
    WHEN NOT EXISTS (SELECT 1 FROM prof p WHERE p.fighter = s.fighter) THEN 'own_profile'
    WHEN NOT EXISTS (SELECT 1 FROM totals x WHERE x.event = s.event AND x.bout = s.bout
                     AND x.fighter = s.opponent) THEN 'opponent_rounds'
    WHEN NOT EXISTS (SELECT 1 FROM prof p WHERE p.fighter = s.opponent) THEN 'opponent_profile'
    ELSE 'kept' END AS reason
  FROM both_sides s)
SELECT reason, count(*) AS sides FROM judged GROUP BY reason"""

CUMULATIVE_FIGHT_TIME_SQL = f"""WITH {EVENTS_CTE},{RESULTS_CTE},{ROUNDS_CTE},{TOTALS_CTE},
tt AS (SELECT t.*, r.total_time FROM totals t JOIN res r ON r.url = t.url)
SELECT t.event, t.bout, t.fighter, t.opponent, t.date,
  CAST(COALESCE((SELECT sum(h.total_time) FROM tt h
                 WHERE h.fighter = t.fighter AND h.date < t.date), 0) AS BIGINT) AS prior_seconds,
  CAST(COALESCE((SELECT sum(h.total_time) FROM tt h
                 WHERE h.fighter = t.opponent AND h.date < t.date), 0) AS BIGINT)
    AS opponent_prior_seconds
FROM tt t"""

TIME_SPLIT_SQL = f"""WITH {CHAIN}
SELECT event, bout, fighter, date,
  CASE WHEN date >= DATE '2022-12-01' THEN 'test' ELSE 'train' END AS split
FROM kept WHERE date >= DATE '2016-01-01'"""

INCREMENTAL_FEATURE_REFRESH_SQL = CAREER_RECORD_SQL
