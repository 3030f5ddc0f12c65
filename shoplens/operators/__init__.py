"""DataFrame -> DataFrame operators over shop events and results."""
