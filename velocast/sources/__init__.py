"""Reading hourly tables and uploads, writing result tables."""
