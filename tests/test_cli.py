"""The command-line runner writes the jobs' outputs. Input lines are invented."""

import glob

from recordkit.__main__ import main


def read_parts(folder):
    text = ""
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            text += fh.read()
    return text.splitlines()


def test_command_line_jobs(spark, tmp_path):
    words = tmp_path / "words.txt"
    words.write_text("a b a\nA  b\n\n", encoding="utf-8")
    grades = tmp_path / "grades.txt"
    grades.write_text("s1\tAl\tA\t90\ns2\tBo\tA\t70\ns3\tCy\tB\t+5\nbad\n", encoding="utf-8")
    numbers = tmp_path / "numbers.txt"
    numbers.write_text("1,2,x\n007,-5\n", encoding="utf-8")

    assert main(["word-count", str(words), str(tmp_path / "wc")]) == 0
    assert sorted(read_parts(tmp_path / "wc")) == sorted(["a\t2", "b\t2", "A\t1", "\t2"])
    assert main(["numeric-mean", str(numbers), str(tmp_path / "mean")]) == 0
    assert read_parts(tmp_path / "mean") == ["10\t3\t3"]
    assert main(["top-five", str(grades), str(tmp_path / "top")]) == 0
    assert sorted(read_parts(tmp_path / "top")) == ["A\t90\t70\t\t\t", "B\t5\t\t\t\t"]
    assert main(["secondary-sort", str(grades), str(tmp_path / "sorted")]) == 0
    assert sorted(glob.glob(str(tmp_path / "sorted" / "shard=*")))
