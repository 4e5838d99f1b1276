"""Plans that run streaming jobs on historical data. Stateful jobs are restarted midway."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.staging import run_with_backlog, run_with_replay
from isotherm.sources.dataset import Dataset
from isotherm.sources.workspace import new_temp_folder
from isotherm.streaming.alerts import TemperatureAnomalies, HeatAlerts
from isotherm.streaming.delivery import DeliveryReconciliation
from isotherm.streaming.repeats import ChangedSnapshots, DeduplicateReadings
from isotherm.streaming.routing import LateRouting
from isotherm.streaming.serving import CurrentConditions, DailySummary
from isotherm.streaming.traffic import HeavyHitterStations, DeliveryLag
from isotherm.streaming.windows import ReportingSessions, SlidingStats


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated on-time readings."""
    job = DeduplicateReadings(spark, new_temp_folder(spark, "drop-repeats"))
    return run_with_backlog(job, Dataset(spark, data_dir))


def stream_changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that are forwarded because their feed's snapshot changed."""
    job = ChangedSnapshots(spark, new_temp_folder(spark, "changed-snapshots"))
    return run_with_backlog(job, Dataset(spark, data_dir))


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per station over one-hour windows that slide every 15 minutes."""
    job = SlidingStats(spark, new_temp_folder(spark, "sliding-stats"))
    return run_with_backlog(job, Dataset(spark, data_dir))


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's messages into sessions and flag whether each session has closed."""
    job = ReportingSessions(spark, new_temp_folder(spark, "sessions"))
    return run_with_backlog(job, Dataset(spark, data_dir))


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of each station's latest reading."""
    job = CurrentConditions(spark, new_temp_folder(spark, "current-conditions"))
    return run_with_replay(job, Dataset(spark, data_dir))


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate heat alerts that open at 32 degrees and close at 30."""
    job = HeatAlerts(spark, new_temp_folder(spark, "heat-alerts"))
    return run_with_backlog(job, Dataset(spark, data_dir))


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, future-dated and undated messages per hour."""
    job = LateRouting(spark, new_temp_folder(spark, "late-routing"))
    job.run(Dataset(spark, data_dir).messages(streaming=True))
    return job.result()


def stream_departure_from_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous messages using each station's historical baseline for that hour of day."""
    dataset = Dataset(spark, data_dir)
    job = TemperatureAnomalies(spark, new_temp_folder(spark, "unusual"))
    job.seed(dataset.stored())
    job.run(dataset.messages(streaming=True))
    return job.result()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each published record to the messages that reached the topic within a minute."""
    dataset = Dataset(spark, data_dir)
    job = DeliveryReconciliation(spark, new_temp_folder(spark, "delivery"))
    return run_with_backlog(job, dataset)


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily summary from stored readings and update it incrementally from the topic."""
    dataset = Dataset(spark, data_dir)
    job = DailySummary(spark, new_temp_folder(spark, "daily-summary"))
    job.seed(dataset.stored())
    return run_with_replay(job, dataset)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of the lag between event time and send time."""
    job = DeliveryLag(spark, new_temp_folder(spark, "delivery-lag"))
    return run_with_replay(job, Dataset(spark, data_dir))


def approx_chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations that account for at least 1% of messages."""
    job = HeavyHitterStations(spark, new_temp_folder(spark, "chatty-stations"))
    return run_with_replay(job, Dataset(spark, data_dir))
