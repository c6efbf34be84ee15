"""Run test files in parallel worker processes, since a single small Spark query leaves most cores idle.

Each process collects the same tests and starts its own session. ``TEST_PROCESSES=1`` runs everything in
the main pytest process.
"""

from __future__ import annotations

import multiprocessing
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from multiprocessing.connection import Connection, wait
from multiprocessing.sharedctypes import Synchronized
from multiprocessing.synchronize import Event

import pytest


def _group_tests_by_file(session: pytest.Session) -> list[list[pytest.Item]]:
    return sorted(
        (list(items) for _, items in groupby(session.items, lambda item: item.path)),
        key=len,
        reverse=True,
    )


@dataclass(eq=False)
class _Worker:
    """Pytest plugin that claims test files via the shared `taken` counter, runs them and reports to the parent."""

    taken: Synchronized
    stopping: Event
    pipe: Connection
    config: pytest.Config | None = None

    def run(self, pytest_args: list[str]) -> None:
        os.dup2(os.open(os.devnull, os.O_WRONLY), 1)
        sys.exit(
            pytest.main(pytest_args, [self])
            not in (pytest.ExitCode.OK, pytest.ExitCode.TESTS_FAILED)
        )

    def _share(self, tests_by_file: list[list[pytest.Item]]) -> Iterator[pytest.Item]:
        while True:
            with self.taken.get_lock():
                index, self.taken.value = self.taken.value, self.taken.value + 1
            if index >= len(tests_by_file):
                return
            yield from (
                item for item in tests_by_file[index] if not self.stopping.is_set()
            )

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        self.config = session.config
        for item, next_item in pairwise(
            chain(self._share(_group_tests_by_file(session)), [None])
        ):
            self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
        return True

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        self.pipe.send(
            self.config.hook.pytest_report_to_serializable(
                config=self.config, report=report
            )
        )


def run_in_processes(session: pytest.Session) -> bool | None:
    """Run the collected tests in workers and forward their reports, or return None to use pytest's default loop."""
    config = session.config
    num_workers = min(
        len(_group_tests_by_file(session)),
        int(os.environ.get("TEST_PROCESSES", min(4, (os.cpu_count() or 1) // 2))),
    )
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None
    context = multiprocessing.get_context("spawn")
    next_file_index = context.Value("i", 0)
    stop_event = context.Event()
    workers = {}
    for worker_id in range(num_workers):
        recv_conn, send_conn = context.Pipe(duplex=False)
        pytest_args = [
            *config.invocation_params.args,
            f"--basetemp={config._tmp_path_factory.getbasetemp()}/{worker_id}",
        ]
        worker = _Worker(next_file_index, stop_event, send_conn)
        workers[recv_conn] = context.Process(
            target=worker.run, args=[pytest_args], daemon=True
        )
        workers[recv_conn].start()
        send_conn.close()
    while workers:
        for pipe in wait(list(workers)):
            try:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=pipe.recv()
                )
            except EOFError:
                workers[pipe].join()
                if workers.pop(pipe).exitcode:
                    pytest.exit(
                        "a test process died", returncode=pytest.ExitCode.INTERNAL_ERROR
                    )
            else:
                config.hook.pytest_runtest_logreport(report=report)
        if session.shouldfail or session.shouldstop:
            stop_event.set()
    return True
