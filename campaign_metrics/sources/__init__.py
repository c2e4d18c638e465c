"""Input schemas, readers and sinks."""

from campaign_metrics.sources.readers import RawInputs, read_raw_inputs, read_source
from campaign_metrics.sources.schemas import INPUT_SCHEMAS
from campaign_metrics.sources.sinks import publish_session_table, publish_table, shared_folder

__all__ = [
    "INPUT_SCHEMAS",
    "RawInputs",
    "publish_session_table",
    "publish_table",
    "read_raw_inputs",
    "read_source",
    "shared_folder",
]
