"""Readers for the shop's tables and topics, batch and streaming."""
