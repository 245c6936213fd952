"""Batched inserts over a stand-in connection that fails now and then."""

import pytest

from tickwise.sinks import jdbc


class Table:
    """Holds committed rows; ``failures`` names the calls that raise, counted
    over all connections.  Half of a failing batch has been taken by then."""

    def __init__(self, failures=()):
        self.rows, self.sizes, self.calls, self.open, self.failures = [], [], 0, 0, set(failures)

    def connect(self):
        self.open += 1
        return Connection(self)


class Connection:
    def __init__(self, table):
        self.table, self.pending = table, []

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self.table.calls += 1
        if self.table.calls in self.table.failures:
            self.pending += rows[:len(rows) // 2]
            raise OSError("connection lost")
        self.pending += rows

    def commit(self):
        self.table.rows += self.pending
        self.table.sizes.append(len(self.pending))
        self.pending = []

    def close(self):
        self.table.open -= 1


def test_failed_batches_leave_no_doubles():
    table, rows = Table(failures=[1, 3, 4, 5]), [(k, str(k)) for k in range(2500)]
    jdbc.insert_rows(iter(rows), table.connect, "INSERT", pause=lambda _: None)
    assert table.rows == rows and table.sizes == [1000, 1000, 500] and table.open == 0


def test_gives_up_after_five_retries():
    table = Table(failures=range(1, 100))
    with pytest.raises(OSError):
        jdbc.insert_rows([(1,)], table.connect, "INSERT", pause=lambda _: None)
    assert (table.calls, table.rows, table.open) == (6, [], 0)


def test_no_rows_need_no_connection():
    jdbc.insert_rows([], None, "INSERT")


def test_slow_rows_go_out_early():
    times = iter(k * 0.06 for k in range(1000))
    cut = list(jdbc.batches(range(10), size=1000, clock=lambda: next(times)))
    assert sum(cut, []) == list(range(10)) and all(len(b) == 4 for b in cut[:-1])
