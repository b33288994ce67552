"""Sources and sinks: project tables, catalogue tables, text files and
document stores."""
