"""boxyard: Spark DataFrame jobs for a box-recycling warehouse.

The warehouse keeps six related tables (workers, boxes, cheeses, storage
slots, the cheese a box held, and where a box is stored) plus four feeds
(box registrations, box changes, key renames and removals).  The package
offers reports over them, validators that return offending rows, and change
propagation with restrict, cascade and set-null actions, all written as
declarative DataFrame plans so that Catalyst and adaptive execution choose
the physical strategy.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
