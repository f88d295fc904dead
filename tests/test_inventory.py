import hashlib

from lakegate.sources.inventory import file_inventory, stored_files


def _store(root, count):
    root.mkdir()
    for i in range(count):
        (root / f"{i}.txt").write_text(f"text {i}")
    return f"file:{root}"


def test_tasks_do_not_grow_with_the_number_of_files(spark, tmp_path):
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    inventory = file_inventory(spark, _store(tmp_path / "many", 1000))
    assert inventory.rdd.getNumPartitions() <= most
    assert {(r.name, r.size, r.md5) for r in inventory.collect()} == {
        (f"{i}.txt", len(f"text {i}"), hashlib.md5(f"text {i}".encode()).hexdigest()) for i in range(1000)
    }


def test_stored_files_are_those_of_the_binary_file_source(spark, tmp_path):
    root = tmp_path / "tree"
    for name in ["a.txt", "b c+%20é.txt", "empty/none", "deep/er/x=1/f", "_k=1/part", "_hidden/f", ".hid/f", "deep/_f", "deep/.f", "g._COPYING_"]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"" if name == "empty/none" else name.encode() * 3)
    (root / "big").write_bytes(b"\x00\xff" * (9 << 20))
    (root / "big2").write_bytes(b"\xff\x00" * (9 << 20))
    want = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"file:{root}")
    got = stored_files(spark, f"file:{root}")
    assert got.columns == want.columns and got.dtypes == want.dtypes
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 6


def test_an_empty_folder_has_no_files(spark, tmp_path):
    assert file_inventory(spark, f"file:{tmp_path}").collect() == []
