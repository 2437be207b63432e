"""Readers that turn arrived report files (CSV text lines) into typed rows."""
