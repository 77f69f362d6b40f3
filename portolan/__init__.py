"""portolan: build, check and query a star-schema lake of traveller arrivals on Spark.

Entry points: :mod:`portolan.jobs` (one ``(spark, root)`` function per
query), :mod:`portolan.plans.pipelines` (lake builds, audits and loads),
:mod:`portolan.streaming.arrivals` (streaming jobs) and :mod:`portolan.cli`.
"""
