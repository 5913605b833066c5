"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that publish output write it to their ``outputs.output_path``; call the job in
``shelfwise.plans`` directly to use another location. Each module has a ``<module>_sql`` companion
with equivalent DuckDB SQL wherever SQL can express the result, and the tests compare the two.
"""
