"""Column names and types of the flight tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered flight record, in table order.
FLIGHT_COLUMNS = [
    "flight_id",
    "flight_date",
    "departure_city",
    "arrival_city",
    "route_type",
    "aircraft_type",
    "flight_duration_minutes",
    "passengers",
    "seat_capacity",
    "load_factor_pct",
    "ticket_price_usd",
    "revenue_usd",
    "delay_minutes",
    "delay_category",
    "on_time_status",
    "weather_condition",
    "fuel_consumption_liters",
    "co2_emissions_kg",
    "customer_rating",
    "day_of_week",
    "month",
    "batch_id",
    "ingested_at",
]

LONG_COLUMNS = ["flight_duration_minutes", "passengers", "seat_capacity", "batch_id"]
DOUBLE_COLUMNS = [
    "load_factor_pct",
    "ticket_price_usd",
    "revenue_usd",
    "delay_minutes",
    "fuel_consumption_liters",
    "co2_emissions_kg",
    "customer_rating",
]

# The ten numeric flight measures, in the order reports list them.
MEASURES = [
    "flight_duration_minutes",
    "passengers",
    "seat_capacity",
    "load_factor_pct",
    "ticket_price_usd",
    "revenue_usd",
    "delay_minutes",
    "fuel_consumption_liters",
    "co2_emissions_kg",
    "customer_rating",
]

# Measures whose outliers dashboard preparation clamps to the IQR fences.
CLIPPED_MEASURES = ["delay_minutes", "revenue_usd", "fuel_consumption_liters"]

# Text columns that dashboard preparation turns into integer codes.
CATEGORY_COLUMNS = [
    "route_type",
    "aircraft_type",
    "delay_category",
    "on_time_status",
    "weather_condition",
    "day_of_week",
    "month",
]


def flight_log_schema() -> T.StructType:
    """Schema of the delivered flight log."""
    fields = []
    for name in FLIGHT_COLUMNS:
        if name in LONG_COLUMNS:
            dtype = T.LongType()
        elif name in DOUBLE_COLUMNS:
            dtype = T.DoubleType()
        elif name == "ingested_at":
            dtype = T.TimestampNTZType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# Header names of the CSV export, in file order, and the flight column each maps to.
EXPORT_HEADER = [
    "Flight_ID",
    "Date",
    "Departure_City",
    "Arrival_City",
    "Route_Type",
    "Aircraft_Type",
    "Flight_Duration_Minutes",
    "Passengers",
    "Seat_Capacity",
    "Load_Factor_%",
    "Ticket_Price_USD",
    "Revenue_USD",
    "Delay_Minutes",
    "Delay_Category",
    "On_Time_Status",
    "Weather_Condition",
    "Fuel_Consumption_Liters",
    "CO2_Emissions_kg",
    "Customer_Rating",
    "Day_of_Week",
    "Month",
]
EXPORT_COLUMNS = FLIGHT_COLUMNS[:21]
