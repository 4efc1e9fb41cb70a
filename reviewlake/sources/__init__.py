"""Readers of landed API responses and their per-crawl scans."""
