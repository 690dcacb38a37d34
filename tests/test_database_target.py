"""What a database target asks of the database; no database runs here."""

from lakeform.sinks.tables import JdbcTarget, moving_statements


def test_an_append_is_noted_and_moved_in_one_transaction():
    assert moving_statements("T_load_1", "T", ['"a"', '"b"'], "loads", False, None) == [
        "INSERT INTO loads VALUES ('T_load_1', 'T', 0, NULL)",
        'INSERT INTO T ("a", "b") SELECT "a", "b" FROM T_load_1',
    ]


def test_a_replace_notes_what_the_table_holds():
    assert moving_statements("T_load_2", "T", ['"a"'], "loads", True, '[3, "it\'s.csv"]') == [
        "DELETE FROM loads WHERE target = 'T' AND replaces = 1",
        "INSERT INTO loads VALUES ('T_load_2', 'T', 1, '[3, \"it''s.csv\"]')",
        "DELETE FROM T",
        'INSERT INTO T ("a") SELECT "a" FROM T_load_2',
    ]


class Recorded(JdbcTarget):
    """A target whose tables are names in a list, and whose statements are kept instead of run."""

    def __init__(self, tables):
        super().__init__("jdbc:none")
        self.tables, self.ran, self.moved = tables, [], []

    def _stage(self, df, table):
        self.tables.append(f"{table}_load_x")
        return f"{table}_load_x"

    def _execute(self, spark, statements):
        self.ran.append(statements)

    def _column_names(self, spark, table):
        return ["a"]

    def _log(self, spark, where):
        return [s for s in self.moved if s in where]

    def exists(self, spark, table):
        return table in self.tables


def test_a_stopped_append_is_finished_once(spark):
    target, staged = Recorded(["T", "lakeform_loads"]), []

    def stop(name):
        staged.append(name)
        raise KeyboardInterrupt

    try:
        target.append(spark.range(1), "T", stop)
    except KeyboardInterrupt:
        pass
    assert staged == ["T_load_x"] and target.ran == []
    target.finish(spark, "T_load_x")
    assert target.ran == [moving_statements("T_load_x", "T", ["a"], "lakeform_loads", False, None)]
    target.moved.append("T_load_x")
    target.finish(spark, "T_load_x")
    assert len(target.ran) == 1
