"""Log files read while they grow; the lines are made up for the tests."""

import os
import random

import pytest

from rillet.sources.log_files import read_log_lines
from rillet.streaming.lines import follow_log_lines
from tests.conftest import rows

TEXTS = {
    "a/access.log": "one\n\ntwo \r\x0b  parts\n" + "x" * 300 + "\nlast\n",
    "a/access.log.1": "\n\n\n",
    "b/names.log": "".join(f"{'é' * (n % 7)} {n}\n" for n in range(200)),
    "b/same.log": "same\n" * 50,
    "empty.log": "",
    "open.log": "done\nnot yet",
}


def write(folder, contents):
    for name, content in contents.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)


def expected(contents):
    return sorted(((name, number, line.decode("utf-8", "replace")) for name, content in contents.items()
                   for number, line in enumerate(content.split(b"\n")[:-1], 1)), key=repr)


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 64 << 20])
def test_table_has_each_complete_line_once_for_any_block_size(spark, scratch, block_bytes):
    contents = {name: text.encode()[:60 * block_bytes] for name, text in TEXTS.items()}
    write(scratch, contents)
    assert rows(read_log_lines(spark, scratch, block_bytes)) == expected(contents)


def test_stream_over_growing_files_equals_the_table(spark, scratch):
    folder, out, contents = f"{scratch}/logs", f"{scratch}/out", {name: text.encode() for name, text in TEXTS.items()}
    draw = random.Random(5)
    cuts = {name: sorted(draw.randint(0, len(c)) for _ in range(2)) + [len(c)] for name, c in contents.items()}
    for step in range(3):  # files end anywhere, within a line or a character too
        grown = {name: c[:cuts[name][step]] for name, c in contents.items() if step or name != "b/same.log"}
        write(folder, grown)
        assert rows(follow_log_lines(spark, folder, out, block_bytes=50)) == expected(grown)
    assert rows(follow_log_lines(spark, folder, out)) == rows(read_log_lines(spark, folder)) == expected(contents)


def test_folder_without_lines(spark, scratch):
    write(f"{scratch}/logs", {"a.log": b"", "b.log": b"no end"})
    assert rows(read_log_lines(spark, f"{scratch}/logs")) == []
    assert rows(follow_log_lines(spark, f"{scratch}/logs", f"{scratch}/out")) == []


def test_file_that_shrank_is_an_error(spark, scratch):
    write(f"{scratch}/logs", {"a.log": b"one\ntwo\n"})
    follow_log_lines(spark, f"{scratch}/logs", f"{scratch}/out")
    write(f"{scratch}/logs", {"a.log": b"one\n"})
    with pytest.raises(Exception, match="shorter than what was already read"):
        follow_log_lines(spark, f"{scratch}/logs", f"{scratch}/out")
