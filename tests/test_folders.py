"""Run folders made up for these tests, broken files included, read into tables."""

from __future__ import annotations

import json

from trackfold.config import Settings
from trackfold.plans.fleet import Fleet
from trackfold.sources.folders import file_report, ingest_folders, plain_path
from trackfold.sources.tables import read_table

HEADER = "timestamp,frame,position.x,position.y,position.z,orientation.roll,orientation.pitch,orientation.yaw\n"


def write(root, files: dict) -> None:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def test_folders_become_tables_whatever_some_files_hold(spark, tmp_path):
    root, out = tmp_path / "nav runs", str(tmp_path / "tables")
    write(root, {
        "hall/1/poses.csv": HEADER + "1.5,map,1,2,,0,0,0.1\n2.5,base_link,nan,2,0,0,0,x\n",
        "hall/1/behaviors.csv": 'message,status_name,timestamp,behavior_name,extra\n"line one\nline ""two"", end",FAILURE,3,nav,1\n,RUNNING,,,\n',
        "hall/1/rosbag2.csv": 'topic,timestamp,pose.covariance\n/amcl_pose,9007199254740993,"[1 2\n 3]"\n/odom,5,\n',
        "hall/1/scenario.config": "test_scenario: {map_file: a.yaml}",
        "hall/2/poses.csv": "",
        "hall/2/behaviors.csv": "timestamp,status_name\n",
        "hall/2/rosbag2.csv": "timestamp,topic\n1,a\n2,b,too many\n3,c\n",
        "hall/2/scenario.config": "{unclosed: [",
        "hall/3/poses.csv": b"timestamp,frame\n\xff\xfe,\xff\n",
        "hall/3/scenario.config": "",
        "hall/3_old/poses.csv": HEADER + "1,map,1,2,3,0,0,0\n",
    })
    plans = tmp_path / "plans.json"
    room = {"space_name": "2.51", "corners": [[0, 0], [0, 2], [2, 2]], "door": [[0, 1], [0, 2]]}
    plans.write_text(json.dumps({"maps": [{"map": "one", "spaces": [room, {**room, "door": None}]}, {"map": "two", "spaces": []}]}))
    ingest_folders(spark, str(root), str(plans), out)

    report = {(r["run_id"], r["file"]): tuple(r)[3:] for r in file_report(spark, out, str(root)).collect()}
    assert report == {
        (1, "poses.csv"): ("ok", 2, 1.5, 2.5), (1, "behaviors.csv"): ("ok", 2, 3.0, 3.0),
        (1, "rosbag2.csv"): ("ok", 2, 5.0, 9007199254740992.0), (1, "scenario.config"): ("ok", 1, None, None),
        (2, "poses.csv"): ("empty", 0, None, None), (2, "behaviors.csv"): ("empty", 0, None, None),
        (2, "rosbag2.csv"): ("ok", 2, 1.0, 3.0), (2, "scenario.config"): ("failed", 0, None, None),
        (3, "poses.csv"): ("failed", 0, None, None), (3, "behaviors.csv"): ("missing", 0, None, None),
        (3, "rosbag2.csv"): ("missing", 0, None, None), (3, "scenario.config"): ("empty", 0, None, None)}
    errors = {r["path"].split("/hall/")[1]: r["error"] for r in read_table(spark, out, "file_errors").collect()}
    assert set(errors) == {"2/rosbag2.csv", "2/scenario.config", "3/poses.csv", "3/scenario.config"}
    assert "3 fields instead of 2" in errors["2/rosbag2.csv"]

    events = read_table(spark, out, "behaviors").orderBy("line").collect()
    assert [(r["line"], r["timestamp"], r["status_name"], r["message"]) for r in events] == [
        (1, 3.0, "FAILURE", 'line one\nline "two", end'), (2, None, "RUNNING", None)]
    bag = read_table(spark, out, "bag_messages").filter("topic = '/amcl_pose'").first()
    assert bag["timestamp"] == 9007199254740993 and bag["pose_covariance"] == "[1 2\n 3]"
    assert [(r["map"], r["map_order"], len(r["spaces"])) for r in read_table(spark, out, "floor_plans").collect()] == [
        ("one", 0, 2), ("two", 1, 0)]
    # The tables serve the other jobs.
    fleet = Fleet(spark, out, Settings(root=plain_path(str(root))), materialize=False)
    assert {(r["run_id"], r["has_poses"]) for r in fleet.runs.collect()} == {(1, True), (2, False), (3, True)}
    assert [(r["scenario"], r["t"], r["x"]) for r in fleet.poses.collect()] == [("hall", 1.5, 1.0)]
