"""Road-sensor analytics on Spark: from camera readings to zone KPIs, alerts, reports and forecasts."""

__version__ = "0.1.0"
