"""Read-only views of the library and the logs, for dashboards, alerts and audits."""
