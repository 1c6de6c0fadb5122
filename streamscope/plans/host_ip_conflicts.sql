-- IPs with more than one host in a monitor's inventory.
SELECT monitor, ip, count(*) AS hosts, list_sort(list(hostid)) AS hostids, min(hostid) AS first_hostid
FROM hosts GROUP BY ALL HAVING count(*) >= 2
