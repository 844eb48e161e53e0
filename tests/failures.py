"""Fault injection helpers that simulate storage failures."""

from itertools import count

from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import Folder


def inject_rename_failures(monkeypatch, failing_call_indices) -> None:
    original_move_to = Folder.move_to
    call_counter = count()

    def move_or_fail(source: Folder, target: Folder) -> None:
        if next(call_counter) in failing_call_indices:
            raise OSError("the store is gone")
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", move_or_fail)


def inject_write_failure(monkeypatch, failing_output: str) -> None:
    original_write = Outputs.write

    def write_or_fail(outputs: Outputs, name: str, df, *args, **kwargs):
        if name == failing_output:
            df = outputs.spark.range(1).where("raise_error('disk full') IS NULL")
        return original_write(outputs, name, df, *args, **kwargs)

    monkeypatch.setattr(Outputs, "write", write_or_fail)
