"""Jobs: functions of ``(spark, folder)`` that read the workload's tables from
``folder``, run the operators and return the result DataFrame.  Jobs that
write (raw landing, staged tables, quarantine tables) write below the
session's shared checkpoint folder and return what they read back."""
