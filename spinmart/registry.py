"""Name-based registry of the jobs that run on a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spinmart.analytics import jobs as analytics
from spinmart.incremental import jobs as incremental
from spinmart.models import jobs as models
from spinmart.quality import jobs as quality
from spinmart.streaming import jobs as streaming
from spinmart.warehouse import jobs as warehouse

Job = Callable[[SparkSession, str], DataFrame]
