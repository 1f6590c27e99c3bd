"""surco: farm sensor telemetry analytics on Apache Spark.

Readings from LoRaWAN field devices arrive with a JSON payload whose keys depend
on the device type.  The package turns them into reports (soil moisture per
plot, irrigation effect, alarms, device health), keeps rollups and a masked
change log, checks data quality, and produces per-tenant views.  Everything is
expressed with the DataFrame API so Catalyst plans it and Spark distributes it.
"""

from surco.session import prepare_session
from surco.sources.tables import Tables

__all__ = ["Tables", "prepare_session"]
