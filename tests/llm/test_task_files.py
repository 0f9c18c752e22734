"""Tests for atomic writes: failed or duplicate task attempts leave one complete file or none."""

import pytest

from footfall.llm.task_files import create


def test_only_completed_attempts_are_committed(tmp_path):
    output_uri = f"file:{tmp_path}"
    with pytest.raises(InterruptedError), create(output_uri, "part") as stream:
        stream.write(b"half")
        assert not (tmp_path / "part").exists()
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []
    with create(output_uri, "part") as slow_attempt, create(
        output_uri, "part"
    ) as fast_attempt:
        slow_attempt.write(b"whole")
        fast_attempt.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]
