"""Fixed values that define the metrics: benign wait types, counter paths, names."""

from __future__ import annotations

# Wait types that are idle or background waits and never a problem; they are
# left out of wait shares and rankings (67 names, in their customary order).
BENIGN_WAIT_TYPES = (
    "BROKER_EVENTHANDLER",
    "BROKER_RECEIVE_WAITFOR",
    "BROKER_TASK_STOP",
    "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER",
    "CHKPT",
    "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT",
    "CLR_SEMAPHORE",
    "CXCONSUMER",
    "DBMIRROR_DBM_EVENT",
    "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE",
    "DBMIRRORING_CMD",
    "DIRTY_PAGE_POLL",
    "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC",
    "FSAGENT",
    "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "FT_IFTSHC_MUTEX",
    "HADR_CLUSAPI_CALL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "HADR_LOGCAPTURE_WAIT",
    "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK",
    "HADR_WORK_QUEUE",
    "KSOURCE_WAKEUP",
    "LAZYWRITER_SLEEP",
    "LOGMGR_QUEUE",
    "MEMORY_ALLOCATION_EXT",
    "ONDEMAND_TASK_QUEUE",
    "PREEMPTIVE_XE_GETTARGETSTATE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "PWAIT_DIRECTLOGCONSUMER_GETNEXT",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "QDS_SHUTDOWN_QUEUE",
    "REDO_THREAD_PENDING_WORK",
    "REQUEST_FOR_DEADLOCK_SEARCH",
    "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK",
    "SLEEP_BPOOL_FLUSH",
    "SLEEP_DBSTARTUP",
    "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY",
    "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED",
    "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK",
    "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP",
    "SNI_HTTP_ACCEPT",
    "SP_SERVER_DIAGNOSTICS_SLEEP",
    "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES",
    "WAIT_FOR_RESULTS",
    "WAITFOR",
    "WAITFOR_TASKSHUTDOWN",
    "WAIT_XTP_RECOVERY",
    "WAIT_XTP_HOST_WAIT",
    "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAIT_XTP_CKPT_CLOSE",
    "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT",
    "XE_TIMER_EVENT",
)

# Performance counters the counter job averages, as \Object(*)\Counter paths
# (20 paths; "(*)" means any instance).
COUNTER_PATHS = (
    r"\SQLServer:Databases(*)\Write Transactions/sec",
    r"\SQLServer:Databases(*)\Transactions/sec",
    r"\SQLServer:SQL Statistics\Batch Requests/sec",
    r"\SQLServer:General Statistics\Processes blocked",
    r"\PhysicalDisk(*)\Avg. Disk sec/Read",
    r"\PhysicalDisk(*)\Avg. Disk sec/Write",
    r"\SQLServer:Access Methods\Page Splits/sec",
    r"\SQLServer:Wait Statistics(*)\Log write waits",
    r"\SQLServer:Wait Statistics(*)\Page IO latch waits",
    r"\PhysicalDisk(*)\Current Disk Queue Length",
    r"\PhysicalDisk(*)\Avg. Disk Read Queue Length",
    r"\PhysicalDisk(*)\Avg. Disk Write Queue Length",
    r"\PhysicalDisk(*)\Disk Read Bytes/sec",
    r"\PhysicalDisk(*)\Disk Write Bytes/sec",
    r"\PhysicalDisk(*)\Disk Bytes/sec",
    r"\Processor Information(*)\% Processor Time",
    r"\LogicalDisk(*)\% Free Space",
    r"\LogicalDisk(*)\Free Megabytes",
    r"\SQLServer:Replication Logreader(*)\Logreader:Delivered Cmds/sec",
    r"\SQLServer:Replication Dist.(*)\Dist:Delivery Latency",
)

# System database instances left out of counter averages (case ignored).
EXCLUDED_COUNTER_INSTANCES = ("model", "master", "msdb", "mssqlsystemresource")

# Job outcome codes and their labels ("Succesful" is the established spelling
# of the label in existing dashboards).
JOB_STATUS_LABELS = {0: "Failed", 1: "Succesful", 3: "Cancelled", 4: "In Progress"}

# Replication job categories.
LOG_READER_CATEGORIES = ("REPL-LogReader", "REPL-Distribution")
SNAPSHOT_CATEGORY = "REPL-Snapshot"

# Poll cadence of each snapshot source, in minutes.
POLL_CADENCE_MINUTES = {
    "wait_stats": 15, "file_io_stats": 15, "session_requests": 10, "job_activity": 5,
    "repl_monitor": 15, "ag_db_replicas": 15, "process_snapshots": 15,
}

# Session ids up to this value are system tasks.
MAX_SYSTEM_SESSION_ID = 50

# Metric names.
WAIT_RESOURCE_METRIC = "sqlserver.waits.resourcewait"
WAIT_CPU_METRIC = "sqlserver.waits.cpuwait"
FILEIO_PREFIX = "sqlserver.fileio."
DISK_QUEUE_METRIC = "SQLServer.FileIO.CurrentDiskQueueLength"
TRANSACTION_DEVIATION_METRIC = "sqlserver.TransactioCountThreshold"
QUERY_DURATION_METRIC = "sqlserver.queryduration"
JOB_STATUS_METRIC = "sqlserver.job.status"
JOB_STOP_METRIC = "sqlserver.repl.job_stop"
SNAPSHOT_STARTED_METRIC = "sqlserver.REPL_Snapshot_Started"
REPL_ERROR_METRIC = "sqlserver.repl.errortext"
PUBLICATION_PREFIX = "sqlserver.repl.pub."
SUBSCRIPTION_PREFIX = "sqlserver.repl.sub."
HADR_PREFIX = "sqlserver.hadr."
