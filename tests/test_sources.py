"""Config parsing, obstacle arguments and prediction record round trips."""

from __future__ import annotations

from trackfold.sources.predictions import RECORD_SCHEMA, read_prediction_records, write_prediction_records
from trackfold.sources.scenarios import extract_obstacles, parse_configs, read_scenarios

ROOT = "/data/nav_runs"

# Made-up scenario configs covering defaults and broken inputs.
FLOW = """test_scenario:
  start_pose: {position: {x: 1.0, y: 2.0, z: 0.0}, orientation: {yaw: 0.5}}
  goal_poses:
    - {position: {x: 3.0, y: 4.0}, orientation: {yaw: 1.0}}
    - {position: {x: 5.0}}
  laserscan_gaussian_noise_std_deviation: 0.07
  static_objects:
    - entity_name: box
      spawn_pose: {position: {x: 1.5, y: 1.5}, orientation: {yaw: 0.2}}
      xacro_arguments: 'width:=0.4, length:=1.2, width:=0.6, color:=1'
    - entity_name: bad
      xacro_arguments: 'width:=wide'
    - spawn_pose: {position: {x: 2.0}}
      xacro_arguments: 'height:=2.0, label'
    - entity_name: twice
      xacro_arguments: 'width:=1:=2'
"""
MINIMAL = "test_scenario: {}\n"
EMPTY = ""
BROKEN = "test_scenario: [unclosed\n"
BAD_NUMBER = "test_scenario:\n  laserscan_random_drop_percentage: lots\n"


def test_configs_defaults_and_failures(spark):
    rows = [(f"{ROOT}/scn/{i}/scenario.config", t) for i, t in enumerate([FLOW, MINIMAL, EMPTY, BROKEN, BAD_NUMBER])]
    raw = spark.createDataFrame(rows, "path string, text string")
    parsed = parse_configs(raw, ROOT)
    scen = {r["run_id"]: r for r in read_scenarios(parsed).collect()}
    assert sorted(scen) == [0, 1]
    a = scen[0]
    assert (a["start_x"], a["start_y"], a["start_yaw"], a["noise"], a["drop_pct"], a["map_file"]) == (
        1.0, 2.0, 0.5, 0.07, 0.0, "")
    assert [tuple(g) for g in a["goals"]] == [(3.0, 4.0, 1.0), (5.0, 0.0, 0.0)]
    assert (a["goal_x"], a["goal_y"]) == (5.0, 0.0)
    b = scen[1]
    assert b["goals"] == [] and b["goal_x"] is None and b["noise"] == 0.02
    obs = {r["obstacle_idx"]: r for r in extract_obstacles(parsed).collect()}
    assert sorted(obs) == [0, 2]
    assert (obs[0]["width"], obs[0]["length"], obs[0]["height"], obs[0]["x"]) == (0.6, 1.2, 1.0, 1.5)
    assert (obs[2]["entity_name"], obs[2]["width"], obs[2]["height"], obs[2]["x"]) == ("unknown", 0.5, 2.0, 2.0)


def test_configs_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    rows = [(f"{ROOT}/scn/{i}/scenario.config", MINIMAL) for i in range(40)]
    spark.createDataFrame(rows, "path string, text string").coalesce(1).write.parquet(str(tmp_path / "configs"))
    parsed = parse_configs(spark.read.parquet(str(tmp_path / "configs")), ROOT)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" in plan[plan.index("MapInPandas"):], plan
    assert parsed.filter("parsed").count() == len(rows)


def test_prediction_records_keep_nulls(spark, tmp_path):
    rows = [("scn", None, "scenario", ["stuck"], {"stuck": 0.7}, {"stuck": "IF a THEN stuck"}, {}, {}, None, 0.7)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    out = str(tmp_path / "pred")
    write_prediction_records(df, out)
    text = "".join(p.read_text() for p in (tmp_path / "pred").glob("*.json"))
    assert '"run_id":null' in text and '"metrics":null' in text
    back = read_prediction_records(spark, out).collect()
    assert back[0]["predicted_anomalies"] == ["stuck"] and back[0]["confidence"] == 0.7
