"""Streaming candle building: watermark rules, the Structured Streaming job and restarts."""
