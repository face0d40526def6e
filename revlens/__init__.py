"""revlens: review analytics on Spark.

Operators (`revlens.operators`) are DataFrame -> DataFrame functions; jobs
(`revlens.plans`, `revlens.streaming`) run them over a folder of tables; readers and
writers live in `revlens.sources`; shared column expressions in `revlens.functions`;
dictionaries and rules in `revlens.config`.
"""

__version__ = "0.1.0"
