"""The jobs, as functions of ``(spark, folder)`` returning a DataFrame.

* ``ads``       ad events: parsing, quarantine, views per campaign window and the
                measurements around them;
* ``devices``   device readings in sliding windows;
* ``trending``  trending hashtags over trailing windows;
* ``words``     word counts in each meaning of "count by key", lookup enrichment;
* ``feeds``     topic values, statuses and broker messages.

Each ``*_sql`` module holds DuckDB SQL stating the expected result of the exact
jobs of its sibling module, used by the tests.
"""
