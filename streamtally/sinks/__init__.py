"""Sinks: console, callbacks, durable batch-keyed tables and the keyed-stream publisher."""
