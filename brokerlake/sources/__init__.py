"""Sources and sinks: table folders, the landing folder of CSV exports, and the stored lake."""
