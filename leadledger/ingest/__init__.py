"""Ingestion of export files into typed raw tables, and the full refresh pipeline that builds all layers."""
