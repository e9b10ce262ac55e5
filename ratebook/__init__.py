"""Consolidate, monitor and analyse electricity tariff calculations on Apache Spark.

Terminology used throughout the package:

agent
    A distribution company.
process
    One tariff calculation, identified by an agent and a process date.
codes
    The twelve integer columns that classify a calculated amount.
line
    A line item of a calculation, identified by a process and the twelve codes. The fact table keeps
    every revision of a line.
profile
    A named set of allow-lists, one for each of the twelve codes.
act
    A resolution that puts tariffs into effect.
request
    The parameters of one report: a year, a month and a list of agents, one per slot.
B1
    The residential tariff subgroup.
"""
