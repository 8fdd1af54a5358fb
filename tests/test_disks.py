"""Disk checks on small hand-made tables."""

import datetime as dt

from fleetpulse.operators.disks import DiskRules, disk_check, filter_and_tag_disks

T1 = dt.datetime(2026, 2, 1)


def test_disk_check(spark):
    # Made up for the test: two mount points, a repeated row, unknown values and an optical drive.
    rows = [("a", T1, "C:\\", "C:\\", "NTFS", False, 100, 40), ("a", T1, "C:\\", "D:\\m", "NTFS", None, 100, 30), ("a", T1, "C:\\", "C:\\", "NTFS", False, 100, 40),
            ("a", T1, "E:\\", None, None, None, None, 5), ("a", T1, "F:\\", "F:\\", "cdfs", True, 9, 0), ("a", T1, "G:\\", "G:\\", "NTFS", True, 0, 0)]
    df = spark.createDataFrame(rows, "server string, collected_at timestamp, device string, mount_point string, file_system string, read_only boolean, total_bytes long, free_bytes long")
    made = {r.device: (r.mount_points, r.total_bytes, r.free_bytes, r.in_use, r.rw_status) for r in disk_check(df).collect()}
    assert made == {"C:\\": (["C:\\", "D:\\m"], 100, 30, 0.7, "OK"), "E:\\": ([], None, 5, None, "UNKNOWN"), "G:\\": (["G:\\"], 0, 0, None, "CRITICAL")}


def test_rules_exclude_and_tag(spark):
    # Made up for the test.
    rows = [("a", "C:", "C:\\", "NTFS", None), ("a", "D:", "D:\\", "CDFS", True), ("a", "E:", "E:\\", "NTFS", True)]
    df = spark.createDataFrame(rows, "server string, device string, mountpoint string, filesystem string, read_only boolean").selectExpr(
        "*", "1.0 AS pct_free_space", "1.0 AS free_megabytes", "timestamp'2026-02-01' AS last_ts")
    rules = DiskRules(excluded_filesystems=("cdfs",), tag_by_filesystem=True, device_tag_re=(("c:", "volume:boot"),))
    made = {r.device: (r.tags, r.read_only) for r in filter_and_tag_disks(df, rules).collect()}
    assert made == {"C:": (["filesystem:NTFS", "volume:boot"], None), "E:": (["filesystem:NTFS"], True)}
