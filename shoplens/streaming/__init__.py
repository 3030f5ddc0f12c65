"""Structured Streaming jobs: metrics per closed window, audiences per logout,
landing of input topics and the results relay."""
